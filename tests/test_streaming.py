"""Streaming jobs over a folder the test fills day by day, with a restart."""

from __future__ import annotations

from builders import PR_SCHEMA, pr, prs_df

from issuelake import schemas
from issuelake.plans import batch, gold, silver
from issuelake.streaming import ingest

ROWS = [
    pr("2024-03-01", 1, updated_at="2024-03-01T10:00:00Z", labels=[(1, "bug"), (1, "bug")]),
    pr("2024-03-01", 2, updated_at="2024-03-01T10:30:00Z", labels=[(2, "docs")]),
    pr("2024-03-02", 1, updated_at="2024-03-02T10:00:00Z", state="closed", closed_at="2024-03-02T10:00:00Z"),
    pr("2024-03-02", 3, title=None),
    pr("2024-03-02", 4, url=None, labels=[(1, "bug")]),
    pr("2024-03-03", 2, updated_at="2024-02-28T10:00:00Z", title="stale resend", labels=[(5, "late")]),
    pr("2024-03-03", 2, updated_at="2024-03-01T10:30:00Z", labels=[(2, "docs")]),
]


def _append_day(spark, folder, day):
    rows = [r for r in ROWS if str(r[0]) == day]
    prs_df(spark, rows).repartition(2).write.mode("append").parquet(folder)


def _stream(spark, folder):
    return spark.readStream.schema(PR_SCHEMA).option("maxFilesPerTrigger", 1).parquet(folder)


def test_pr_ingest_survives_a_restart(spark, tmp_path):
    folder, root = str(tmp_path / "in"), str(tmp_path / "current")
    checkpoint = f"{root}/_checkpoint"
    _append_day(spark, folder, "2024-03-01")
    ingest.start_pr_ingest(_stream(spark, folder), root, checkpoint).awaitTermination()
    for d in ["2024-03-02", "2024-03-03"]:
        _append_day(spark, folder, d)
    ingest.start_pr_ingest(_stream(spark, folder), root, checkpoint).awaitTermination()
    got = sorted(map(tuple, ingest.read_current_prs(spark, root).collect()))
    wh = batch.Warehouse(str(tmp_path / "wh"))
    raw = prs_df(spark, ROWS)
    batch.load_days(spark, wh, ["2024-03-01", "2024-03-02", "2024-03-03"], raw_prs=raw, tables=["pull_requests"])
    merged = batch.merge_days_into_current(spark, wh, "pull_requests").select(*ingest.CURRENT_COLUMNS)
    assert got == sorted(map(tuple, merged.collect()))
    assert len(got) == 2


def test_label_counts_and_hourly_activity(spark, tmp_path):
    folder = str(tmp_path / "in")
    for d in ["2024-03-01", "2024-03-02", "2024-03-03"]:
        _append_day(spark, folder, d)
    labels_root, hourly_root = str(tmp_path / "labels"), str(tmp_path / "hourly")
    ingest.start_label_counts(_stream(spark, folder), labels_root, f"{labels_root}/_cp").awaitTermination()
    got = sorted(map(tuple, ingest.read_label_counts(spark, labels_root).collect()))
    expected = gold.label_metrics(silver.silver_pr_labels(prs_df(spark, ROWS)), "2024-03-03")
    assert got == sorted((r.label_id, r.label_name, r.nb_pull_requests) for r in expected.collect())
    rejected = silver.rejected_label_rows(prs_df(spark, ROWS))
    assert sorted(map(tuple, ingest.read_rejected_labels(spark, labels_root).collect())) == sorted(map(tuple, rejected.collect()))
    assert rejected.count() > 0
    ingest.start_hourly_activity(_stream(spark, folder), hourly_root, f"{hourly_root}/_cp").awaitTermination()
    hourly = {(r.window_start.isoformat(), r.versions, r.prs) for r in ingest.read_hourly_activity(spark, hourly_root).collect()}
    # PRs 1 and 2, plus PR 3 whose missing title does not matter here; the resend of PR 2 counts once.
    assert ("2024-03-01T10:00:00", 3, 3) in hourly
    assert ("2024-02-28T10:00:00", 1, 1) in hourly


def test_accepted_rows_of_a_batch_are_computed_once(spark, tmp_path, monkeypatch):
    kept = []
    merge = ingest.merge_current

    def watched(session, root, incoming, *more):
        kept.append(incoming.storageLevel.useMemory)
        merge(session, root, incoming, *more)

    monkeypatch.setattr(ingest, "merge_current", watched)
    folder, root = str(tmp_path / "in"), str(tmp_path / "current")
    prs_df(spark, ROWS).coalesce(1).write.parquet(folder)
    ingest.start_pr_ingest(_stream(spark, folder), root, f"{root}/_checkpoint").awaitTermination()
    # The merge uses them twice.
    assert kept == [True]
    assert ingest.read_current_prs(spark, root).count() == 2


def test_current_table_is_listed_by_few_tasks(spark, tmp_path):
    root = str(tmp_path / "current")
    rows = silver.silver_pull_requests(prs_df(spark, [pr("2024-03-01", n * batch.NEIGHBOURS) for n in range(1, 80)]))
    batch.merge_current(spark, root, rows, schemas.SILVER_PULL_REQUESTS)
    context = spark.sparkContext
    context.setJobGroup("current-listing", "")
    try:
        found = batch.read_current(spark, root, schemas.SILVER_PULL_REQUESTS)
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    status = context.statusTracker()
    stages = [status.getStageInfo(s) for job in status.getJobIdsForGroup("current-listing") for s in status.getJobInfo(job).stageIds]
    assert stages and max(s.numTasks for s in stages) <= 4 * context.defaultParallelism
    assert found.count() == 79
