"""Stored loads: day partitions, reruns, failed checks, backfill resume and merges."""

from __future__ import annotations

import pytest
from builders import issue, issues_df, pr, prs_df
from pyspark.sql import functions as F

from issuelake.operators.checks import DataQualityError
from issuelake.plans import batch, gold, silver
from issuelake.sources.storage import StagedWrite


def _keys(df):
    return sorted((str(r.integrated_at), r.repo_name, r.number) for r in df.collect())


def _two_days(spark):
    prs = prs_df(
        spark,
        [
            pr("2024-03-01", 1, updated_at="2024-03-01T10:00:00Z", labels=[(1, "bug")]),
            pr("2024-03-01", 2, updated_at="2024-03-01T11:00:00Z"),
            pr("2024-03-02", 1, updated_at="2024-03-02T10:00:00Z", state="closed", closed_at="2024-03-02T10:00:00Z",
               labels=[(1, "bug")]),
            pr("2024-03-02", 2, updated_at="2024-02-28T10:00:00Z", title="stale resend"),
        ],
    )
    iss = issues_df(spark, [issue("2024-03-01", 1, pr_number=1), issue("2024-03-02", 5)])
    return prs, iss


def test_day_loads_replace_only_their_day(spark, warehouse):
    prs, iss = _two_days(spark)
    wh = batch.Warehouse(warehouse)
    batch.load_days(spark, wh, ["2024-03-01"], prs, iss)
    batch.load_days(spark, wh, ["2024-03-02"], prs, iss)
    assert _keys(batch.read_silver(spark, wh, "pull_requests")) == [
        ("2024-03-01", "acme/api", 1),
        ("2024-03-01", "acme/api", 2),
        ("2024-03-02", "acme/api", 1),
        ("2024-03-02", "acme/api", 2),
    ]
    # Rerunning a day with fewer rows, then with none, changes only that day.
    fewer = prs.where(~((F.col("export_day") == "2024-03-02") & (F.col("number") == 2)))
    batch.load_days(spark, wh, ["2024-03-02"], fewer, iss)
    assert ("2024-03-02", "acme/api", 2) not in _keys(batch.read_silver(spark, wh, "pull_requests"))
    batch.load_days(spark, wh, ["2024-03-02"], prs.where("false"), iss.where("false"))
    assert _keys(batch.read_silver(spark, wh, "pull_requests")) == [
        ("2024-03-01", "acme/api", 1),
        ("2024-03-01", "acme/api", 2),
    ]
    assert batch.read_silver(spark, wh, "issues", ["2024-03-02"]).count() == 0


def test_rerun_gives_the_same_partition(spark, warehouse):
    prs, iss = _two_days(spark)
    wh = batch.Warehouse(warehouse)
    batch.load_days(spark, wh, ["2024-03-01", "2024-03-02"], prs, iss)
    first = sorted(map(tuple, batch.read_silver(spark, wh, "pull_requests").collect()))
    batch.load_days(spark, wh, ["2024-03-02"], prs, iss)
    assert sorted(map(tuple, batch.read_silver(spark, wh, "pull_requests").collect())) == first


def test_failed_check_leaves_stored_data_unchanged(spark, warehouse):
    prs, iss = _two_days(spark)
    wh = batch.Warehouse(warehouse)
    batch.load_days(spark, wh, ["2024-03-01"], prs, iss)
    before = sorted(map(tuple, batch.read_silver(spark, wh, "pull_requests").collect()))
    writer = StagedWrite(spark, f"{warehouse}/_staging/test")
    bad = silver.silver_pull_requests(prs.where(F.col("export_day") == "2024-03-01"))
    staged = writer.stage(bad.unionByName(bad), batch.SILVER_SCHEMAS["pull_requests"], partition="integrated_at")
    with pytest.raises(DataQualityError):
        writer.check(staged, "pull_requests", key=["integrated_at", "repo_name", "number"])
    wrong_day = writer.stage(bad, batch.SILVER_SCHEMAS["pull_requests"], partition="integrated_at")
    with pytest.raises(DataQualityError):
        writer.check(wrong_day, "pull_requests", day_column="integrated_at", days=["2024-03-05"])
    writer.cleanup()
    assert sorted(map(tuple, batch.read_silver(spark, wh, "pull_requests").collect())) == before


def test_backfill_resumes_and_matches_the_daily_batches(spark, warehouse, tmp_path):
    prs, iss = _two_days(spark)
    wh = batch.Warehouse(warehouse)
    # A backfill that stopped after the first day: only that day is recorded.
    batch.load_days(spark, wh, ["2024-03-01"], prs, iss)
    batch.record_days(spark, wh, "backfill", ["2024-03-01"])
    assert batch.completed_days(spark, wh, "backfill") == {"2024-03-01"}
    counts = sorted(tuple(r) for r in batch.backfill_all_days(spark, wh, prs, iss).collect())
    assert [(str(d), t, n) for d, t, n in counts] == [
        ("2024-03-01", "issues", 1),
        ("2024-03-01", "pull_requests", 2),
        ("2024-03-01", "pull_requests_labels", 1),
        ("2024-03-02", "issues", 1),
        ("2024-03-02", "pull_requests", 2),
        ("2024-03-02", "pull_requests_labels", 1),
    ]
    expected = sorted(map(tuple, gold.pr_metrics(silver.silver_pull_requests(prs), silver.silver_issues(iss)).collect()))
    assert sorted(map(tuple, batch.read_gold(spark, wh, "pull_requests_metrics").collect())) == expected
    # Daily batches in reverse order, with a rerun, end in the same metrics.
    other = batch.Warehouse(str(tmp_path / "daily"))
    for d in ["2024-03-02", "2024-03-01", "2024-03-02"]:
        out = batch.run_daily_batch(spark, other, prs, iss, d)
    assert sorted(map(tuple, out.collect())) == expected
    labels = {tuple(r)[:3] for r in batch.read_gold(spark, other, "labels_metrics").collect()}
    assert labels == {("1", "bug", 1)}


def test_current_state_merge_is_order_free_and_idempotent(spark, warehouse, tmp_path):
    prs, iss = _two_days(spark)
    wh = batch.Warehouse(warehouse)
    batch.load_days(spark, wh, ["2024-03-01", "2024-03-02"], prs, iss)
    a = batch.merge_days_into_current(spark, wh, "pull_requests", ["2024-03-02"])
    a = batch.merge_days_into_current(spark, wh, "pull_requests", ["2024-03-01"])
    a = batch.merge_days_into_current(spark, wh, "pull_requests", ["2024-03-01"])
    rows = {r.number: r for r in a.collect()}
    assert rows[1].state == "closed" and rows[2].title == "A change"
    b_wh = batch.Warehouse(str(tmp_path / "b"))
    batch.load_days(spark, b_wh, ["2024-03-01", "2024-03-02"], prs, iss)
    b = batch.merge_days_into_current(spark, b_wh, "pull_requests")
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_merge_rewrites_only_the_blocks_it_touches(spark, warehouse):
    prs = prs_df(spark, [pr("2024-03-01", 1), pr("2024-03-01", 9000), pr("2024-03-02", 1, updated_at="2024-03-02T10:00:00Z", title="newer")])
    wh = batch.Warehouse(warehouse)
    batch.load_days(spark, wh, ["2024-03-01", "2024-03-02"], raw_prs=prs, tables=["pull_requests"])

    def files(rows):
        return {r.number: r.file for r in rows.select("number", F.input_file_name().alias("file")).collect()}

    before = files(batch.merge_days_into_current(spark, wh, "pull_requests", ["2024-03-01"]))
    merged = batch.merge_days_into_current(spark, wh, "pull_requests", ["2024-03-02"])
    after = files(merged)
    assert after[9000] == before[9000] and after[1] != before[1]
    assert {r.number: r.title for r in merged.collect()} == {1: "newer", 9000: "A change"}


def test_stopped_merge_is_completed_by_the_next(spark, warehouse, monkeypatch):
    prs = prs_df(spark, [pr("2024-03-01", 1), pr("2024-03-01", 2), pr("2024-03-02", 1, updated_at="2024-03-02T10:00:00Z", title="newer")])
    wh = batch.Warehouse(warehouse)
    batch.load_days(spark, wh, ["2024-03-01", "2024-03-02"], raw_prs=prs, tables=["pull_requests"])
    batch.merge_days_into_current(spark, wh, "pull_requests", ["2024-03-01"])

    def stop(*_):
        raise InterruptedError("stopped for the test")

    with monkeypatch.context() as patched:
        patched.setattr(batch, "_replace_blocks", stop)
        with pytest.raises(InterruptedError):
            batch.merge_days_into_current(spark, wh, "pull_requests", ["2024-03-02"])
    merged = batch.merge_days_into_current(spark, wh, "pull_requests", ["2024-03-01"])
    assert {r.number: r.title for r in merged.collect()} == {1: "newer", 2: "A change"}


def test_missing_required_values_publish_nothing(spark, warehouse):
    good = silver.silver_pull_requests(prs_df(spark, [pr("2024-03-01", 1), pr("2024-03-01", 2)]))
    writer = StagedWrite(spark, f"{warehouse}/_staging/test")
    staged = writer.stage(good.withColumn("title", F.when(F.col("number") == 1, F.col("title"))), batch.SILVER_SCHEMAS["pull_requests"])
    with pytest.raises(DataQualityError, match="1 rows lack title"):
        writer.check(staged, "pull_requests")
    writer.cleanup()
    assert batch.read_silver(spark, batch.Warehouse(warehouse), "pull_requests").count() == 0


def _changing_days(spark):
    prs = [
        pr("2024-03-01", 1), pr("2024-03-01", 2), pr("2024-03-02", 3),
        pr("2024-03-02", 1, updated_at="2024-03-02T10:00:00Z", state="closed", closed_at="2024-03-02T10:00:00Z"),
        # Sent again, unchanged and stale.
        pr("2024-03-03", 1, updated_at="2024-03-02T10:00:00Z", state="closed", closed_at="2024-03-02T10:00:00Z"), pr("2024-03-04", 1),
    ]
    issues = [issue("2024-03-03", 2, pr_number=2), issue("2024-03-04", 2, pr_number=2, state="closed", updated_at="2024-03-04T09:00:00Z"), issue("2024-03-04", 9)]
    return prs_df(spark, prs), issues_df(spark, issues)


def test_daily_batches_compute_only_touched_metrics(spark, warehouse, monkeypatch):
    prs, issues = _changing_days(spark)
    wh, computed, whole = batch.Warehouse(warehouse), [], gold.pr_metrics

    def counted(silver_prs, silver_issues):
        computed.append(sorted(r.number for r in silver_prs.select("number").distinct().collect()))
        return whole(silver_prs, silver_issues)

    monkeypatch.setattr(gold, "pr_metrics", counted)
    for day in range(1, 5):
        out = batch.run_daily_batch(spark, wh, prs, issues, f"2024-03-0{day}")
    assert computed == [[1, 2], [1, 3], [1, 2], [1, 2]]
    expected = whole(silver.silver_pull_requests(prs), silver.silver_issues(issues)).collect()
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, expected))
    # A day that lost its rows takes their pull request along.
    out = batch.run_daily_batch(spark, wh, prs.where("number != 3"), issues, "2024-03-02")
    assert sorted(r.pull_request_number for r in out.collect()) == [1, 2]


def test_label_increments_never_double_count(spark, warehouse):
    prs, _ = _two_days(spark)
    wh = batch.Warehouse(warehouse)
    labels = silver.silver_pr_labels(prs)
    for d in ["2024-03-02", "2024-03-01", "2024-03-02"]:
        out = batch.add_label_day(spark, wh, labels.where(F.col("integrated_at") == d), [d], d)
    assert [(r.label_id, r.label_name, r.nb_pull_requests) for r in out.collect()] == [("1", "bug", 1)]


def test_day_without_labels_or_milestones_loads(spark, warehouse):
    prs = prs_df(spark, [pr("2024-03-05", 1, labels=None, milestone=None), pr("2024-03-05", 2, labels=[])])
    wh = batch.Warehouse(warehouse)
    batch.load_days(spark, wh, ["2024-03-05"], raw_prs=prs, tables=["pull_requests", "pull_requests_labels"])
    assert batch.read_silver(spark, wh, "pull_requests").count() == 2
    assert batch.read_silver(spark, wh, "pull_requests_labels").count() == 0


def test_later_day_omissions_and_stale_versions_keep_the_newest(spark, warehouse):
    prs = prs_df(
        spark,
        [
            pr("2024-03-01", 1, updated_at="2024-03-01T10:00:00Z", title="one v2"),
            pr("2024-03-01", 2, updated_at="2024-03-01T10:00:00Z", title="two v2"),
            # Day 2 omits PR 1 and resends an older version of PR 2.
            pr("2024-03-02", 2, updated_at="2024-02-28T10:00:00Z", title="two v1"),
        ],
    )
    metrics = gold.pr_metrics(silver.silver_pull_requests(prs), silver.silver_issues(issues_df(spark, [])))
    assert sorted(r.pull_request_title for r in metrics.collect()) == ["one v2", "two v2"]
