"""Stored warehouse jobs: daily loads, backfill, gold rebuilds and current-state merges.

A :class:`Warehouse` is a folder holding the silver snapshots (partitioned by
``integrated_at``), the gold tables, the quarantine and job progress. Every
load stages its rows, checks them, and publishes only when all checks pass,
so a failed check leaves stored data unchanged and a rerun after a stop gives
the same tables as one clean run.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from issuelake import schemas
from issuelake.operators.dedup import latest_per_key, newest_first
from issuelake.operators.shaping import conform
from issuelake.plans import gold, silver
from issuelake.session import written
from issuelake.sources.landing import corrupt_export_files
from issuelake.sources.storage import (
    SUCCESS_MARKER,
    Staged,
    StagedWrite,
    few_listing_tasks,
    list_subfolders,
    path_exists,
    read_partitioned,
    read_table,
    rebalanced,
    remove_own_folder,
)

ISSUES = "issues"
PULL_REQUESTS = "pull_requests"
PULL_REQUESTS_LABELS = "pull_requests_labels"
#: Progress of full day loads, shared by the backfill and the daily batch.
LOADED = "backfill"
#: Days loaded and recorded at a time, so that a stop costs at most these.
BATCH_DAYS = 90
SILVER_TABLES = (ISSUES, PULL_REQUESTS, PULL_REQUESTS_LABELS)

SILVER_SCHEMAS = {
    ISSUES: schemas.SILVER_ISSUES,
    PULL_REQUESTS: schemas.SILVER_PULL_REQUESTS,
    PULL_REQUESTS_LABELS: schemas.SILVER_PR_LABELS,
}
SILVER_KEYS = {ISSUES: ["repo_name", "number"], PULL_REQUESTS: ["repo_name", "number"], PULL_REQUESTS_LABELS: []}

GOLD_TABLES = {
    "pull_requests_metrics": (schemas.PR_METRICS, schemas.PR_METRICS_KEY),
    "labels_metrics": (schemas.LABEL_METRICS, schemas.LABEL_METRICS_KEY),
}

LABEL_QUARANTINE = T.StructType(
    [
        T.StructField("integrated_at", T.DateType()),
        T.StructField("pull_requests_id", T.LongType()),
        T.StructField("pull_request_number", T.LongType()),
        T.StructField("repo_name", T.StringType()),
        T.StructField("label_id", T.StringType()),
        T.StructField("label_name", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)
QUARANTINE = T.StructType(
    [
        T.StructField("entity", T.StringType()),
        T.StructField("export_file", T.StringType()),
        T.StructField("id", T.LongType()),
        T.StructField("number", T.LongType()),
        T.StructField("raw_created_at", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("export_day", T.DateType()),
    ]
)


@dataclass(frozen=True)
class Warehouse:
    """Folder layout of one warehouse."""

    root: str

    def silver(self, table: str) -> str:
        return f"{self.root}/silver/{table}"

    def gold(self, table: str) -> str:
        return f"{self.root}/gold/{table}"

    def quarantine(self, table: str) -> str:
        return f"{self.root}/quarantine/{table}"

    def current(self, table: str) -> str:
        return f"{self.root}/current/{table}"

    def state(self, name: str) -> str:
        return f"{self.root}/state/{name}"

    def progress(self, job: str) -> str:
        return f"{self.root}/_progress/{job}"

    @property
    def staging(self) -> str:
        return f"{self.root}/_staging"


def _days_filter(df: DataFrame, days: Sequence[dt.date | str]) -> DataFrame:
    return df.where(F.col("export_day").isin(*[F.lit(str(d)).cast("date") for d in days]))


def quarantined_records(raw: DataFrame, entity: str) -> DataFrame:
    """Raw rows of one entity that the silver loads reject, with the first failing check as ``reason``."""
    prepare = silver.prepare_issues if entity == ISSUES else silver.prepare_pull_requests
    return prepare(raw).where(F.col("reject_reason").isNotNull()).select(
        F.lit(entity).alias("entity"),
        "export_file",
        F.col("id").cast("bigint").alias("id"),
        F.col("number").cast("bigint").alias("number"),
        "raw_created_at",
        F.col("reject_reason").alias("reason"),
        "export_day",
    )


def load_days(
    spark: SparkSession,
    wh: Warehouse,
    days: Sequence[dt.date | str],
    raw_prs: DataFrame | None = None,
    raw_issues: DataFrame | None = None,
    tables: Iterable[str] = SILVER_TABLES,
) -> None:
    """Load the given export days into the silver tables in one job per table.

    All requested tables are staged and checked before any is published, so
    one failing table leaves every stored table unchanged. Only the given
    days' partitions are replaced; other days are untouched.
    """
    tables = list(tables)
    days = [str(d) for d in days]
    prs = _days_filter(raw_prs, days) if raw_prs is not None else None
    iss = _days_filter(raw_issues, days) if raw_issues is not None else None
    builders = {
        ISSUES: (lambda: silver.silver_issues(iss)) if iss is not None else None,
        PULL_REQUESTS: (lambda: silver.silver_pull_requests(prs)) if prs is not None else None,
        PULL_REQUESTS_LABELS: (lambda: silver.silver_pr_labels(prs)) if prs is not None else None,
    }
    writer = StagedWrite(spark, f"{wh.staging}/load-{uuid.uuid4().hex[:8]}")
    try:
        staged: dict[str, Staged] = {}
        for table in tables:
            build = builders[table]
            if build is None:
                continue
            schema = SILVER_SCHEMAS[table]
            df = writer.stage(build(), schema, partition="integrated_at", rebalance=len(days) > 1)
            writer.check(
                df,
                table,
                key=["integrated_at", *SILVER_KEYS[table]] if SILVER_KEYS[table] else (),
                day_column="integrated_at",
                days=days,
            )
            staged[table] = df
        quarantines = [(quarantined_records(raw, entity), QUARANTINE, entity, "export_day") for entity, raw in ((PULL_REQUESTS, prs), (ISSUES, iss)) if raw is not None]
        if PULL_REQUESTS_LABELS in staged:
            quarantines.append((silver.rejected_label_rows(prs), LABEL_QUARANTINE, PULL_REQUESTS_LABELS, "integrated_at"))
        set_aside = [
            (writer.stage(rows, schema, partition=day, rebalance=len(days) > 1), wh.quarantine(table), day)
            for rows, schema, table, day in quarantines
        ]
        for table, rows in staged.items():
            writer.publish_days(rows, wh.silver(table), "integrated_at", days)
        for rows, root, day in set_aside:
            writer.publish_days(rows, root, day, days)
    finally:
        writer.cleanup()


def read_silver(
    spark: SparkSession, wh: Warehouse, table: str, days: Sequence[dt.date | str] | None = None
) -> DataFrame:
    """Stored silver rows of ``table``, optionally only some days (partition pruned)."""
    return read_partitioned(spark, wh.silver(table), SILVER_SCHEMAS[table], days)


def silver_rows(spark: SparkSession, wh: Warehouse, days: dict[str, list[str]]) -> DataFrame:
    """The stored pull requests and issues of some days per entity, in the columns that both tables have."""
    common = ["integrated_at", "repo_name", "number", "id", "title", "state", "created_at", "updated_at", "closed_at"]
    parts = [read_silver(spark, wh, e, days[e]).select(F.lit(e).alias("entity"), *common) for e in (PULL_REQUESTS, ISSUES)]
    return parts[0].unionByName(parts[1])


UNREADABLE = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("entity", T.StringType()),
        T.StructField("line_number", T.LongType()),
        T.StructField("bytes", T.LongType()),
        T.StructField("export_day", T.DateType()),
    ]
)


def store_days(spark: SparkSession, wh: Warehouse, table: str, rows: DataFrame, days: Sequence[dt.date | str]) -> DataFrame:
    """Replace ``days`` of a quarantine table partitioned by ``export_day``; return the table."""
    fields = [f for f in rows.schema.fields if f.name != "export_day"]
    schema = T.StructType([*[T.StructField(f.name, f.dataType) for f in fields], T.StructField("export_day", T.DateType())])
    writer = StagedWrite(spark, f"{wh.staging}/{table}-{uuid.uuid4().hex[:8]}")
    try:
        staged = writer.stage(rows.select(*schema.fieldNames()), schema, "export_day", rebalance=True)
        writer.publish_days(staged, wh.quarantine(table), "export_day", days)
    finally:
        writer.cleanup()
    return read_partitioned(spark, wh.quarantine(table), schema)


def store_unreadable(spark: SparkSession, wh: Warehouse, files: DataFrame) -> None:
    """List the files, and lines of JSON Lines files, that can't be read; a rerun replaces the days of ``files``."""
    days = [str(r[0]) for r in files.select("export_day").distinct().collect() if r[0] is not None]
    store_days(spark, wh, "files", corrupt_export_files(files), days)


def read_unreadable(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """The exported files and lines that could not be read, by export day."""
    return read_partitioned(spark, wh.quarantine("files"), UNREADABLE)


def read_quarantine(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Stored quarantine rows of both entities."""
    schema = T.StructType([f for f in QUARANTINE.fields])
    parts = [read_partitioned(spark, wh.quarantine(e), schema) for e in (PULL_REQUESTS, ISSUES)]
    return parts[0].unionByName(parts[1])


def read_label_quarantine(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Stored label assignments that a load set aside, with the first missing column as ``reason``."""
    return read_partitioned(spark, wh.quarantine(PULL_REQUESTS_LABELS), LABEL_QUARANTINE)


def rebuild_label_metrics(spark: SparkSession, wh: Warehouse, run_day: dt.date | str) -> None:
    """Replace labels_metrics from the label rows of every stored day."""
    replace_gold(spark, wh, "labels_metrics", gold.label_metrics(read_silver(spark, wh, PULL_REQUESTS_LABELS), run_day))


def rebuild_gold(spark: SparkSession, wh: Warehouse, run_day: dt.date | str) -> DataFrame:
    """Rebuild labels_metrics and pull_requests_metrics from every stored silver day; return the pull-request metrics."""
    rebuild_label_metrics(spark, wh, run_day)
    metrics = gold.pr_metrics(read_silver(spark, wh, PULL_REQUESTS), read_silver(spark, wh, ISSUES))
    return replace_gold(spark, wh, "pull_requests_metrics", metrics)


def replace_gold(spark: SparkSession, wh: Warehouse, table: str, rows: DataFrame) -> DataFrame:
    """Replace a gold table once its new rows are written and their key is unique; return it."""
    schema, key = GOLD_TABLES[table]
    writer = StagedWrite(spark, f"{wh.staging}/{table}-{uuid.uuid4().hex[:8]}")
    try:
        staged = writer.stage(rows, schema)
        writer.check(staged, table, key)
        writer.publish_table(staged, wh.gold(table))
    finally:
        writer.cleanup()
    return read_gold(spark, wh, table)


#: What a load can change in the metrics: pull requests by id, and numbers of issue records.
Touched = tuple[DataFrame, DataFrame]


def touched_by(spark: SparkSession, wh: Warehouse, days: Sequence[dt.date | str]) -> Touched:
    """The pull requests and issue records in the stored silver rows of some days."""
    prs = read_silver(spark, wh, PULL_REQUESTS, days).select("id").distinct()
    issues = read_silver(spark, wh, ISSUES, days).where(F.col("pull_request_number").isNotNull())
    return written(prs, "touched-prs"), written(issues.select("repo_name", "pull_request_number").distinct(), "touched-issues")


def refresh_pr_metrics(spark: SparkSession, wh: Warehouse, *loads: Touched) -> DataFrame:
    """Bring the stored pull-request metrics up to date after loads, computing only the pull requests they touched.

    A reload also touches what the replaced rows held, so pass both what
    :func:`touched_by` found before the load and after it. Returns the table.
    """
    prs, issues = read_silver(spark, wh, PULL_REQUESTS), read_silver(spark, wh, ISSUES)
    ids, numbers = (reduce(DataFrame.union, parts) for parts in zip(*loads, strict=True))
    same_number = [prs["repo_name"] == numbers["repo_name"], prs["number"].cast("bigint") == numbers["pull_request_number"]]
    ids = written(ids.union(prs.join(numbers, same_number, "left_semi").select("id")).distinct(), "touched")
    versions = prs.join(ids, "id", "left_semi")
    records = versions.select("repo_name", F.col("number").cast("bigint").alias("pull_request_number")).distinct()
    fresh = gold.pr_metrics(versions, issues.join(records, ["repo_name", "pull_request_number"], "left_semi"))
    kept = read_gold(spark, wh, "pull_requests_metrics").join(ids.withColumnRenamed("id", "pull_requests_id"), "pull_requests_id", "left_anti")
    return replace_gold(spark, wh, "pull_requests_metrics", kept.select(*fresh.columns).union(fresh))


CHANGE_FEED = T.StructType(
    [
        T.StructField("change_type", T.StringType(), False),
        *schemas.PR_METRICS.fields,
        T.StructField("export_day", T.DateType(), False),
    ]
)


def store_change_feed(spark: SparkSession, wh: Warehouse, feed: DataFrame, days: Sequence[dt.date | str]) -> DataFrame:
    """Store the metrics changes by export day, and the metrics that they add up to; return the stored feed."""
    writer = StagedWrite(spark, f"{wh.staging}/feed-{uuid.uuid4().hex[:8]}")
    try:
        staged = writer.stage(feed.select(*CHANGE_FEED.fieldNames()), CHANGE_FEED, partition="export_day", rebalance=True)
        writer.check(staged, "metrics_changes", ["export_day", "pull_requests_id"], "export_day", days)
        newest = latest_per_key(staged.rows, ["pull_requests_id"], newest_first("export_day"))
        metrics = writer.stage(newest.select(*schemas.PR_METRICS.fieldNames()), schemas.PR_METRICS)
        writer.publish_days(staged, wh.gold("metrics_changes"), "export_day", days)
        writer.publish_table(metrics, wh.gold("pull_requests_metrics"))
    finally:
        writer.cleanup()
    return read_partitioned(spark, wh.gold("metrics_changes"), CHANGE_FEED)


def read_gold(spark: SparkSession, wh: Warehouse, table: str) -> DataFrame:
    return read_table(spark, wh.gold(table), GOLD_TABLES[table][0])


def run_daily_batch(
    spark: SparkSession, wh: Warehouse, raw_prs: DataFrame, raw_issues: DataFrame, load_day: dt.date | str
) -> DataFrame:
    """One day's batch: load its three silver partitions, then bring both gold tables up to date.

    Only the metrics of pull requests that the day touches are computed. The
    day is recorded as loaded, so a later backfill or daily batch leaves it
    alone. Returns the stored pull-request metrics over every day loaded so far.
    """
    before = touched_by(spark, wh, [load_day])
    load_days(spark, wh, [load_day], raw_prs, raw_issues)
    record_days(spark, wh, LOADED, [str(load_day)])
    rebuild_label_metrics(spark, wh, load_day)
    if not path_exists(spark, wh.gold("pull_requests_metrics")):
        return rebuild_gold(spark, wh, load_day)
    return refresh_pr_metrics(spark, wh, before, touched_by(spark, wh, [load_day]))


def export_days(raw_prs: DataFrame, raw_issues: DataFrame) -> list[str]:
    """Every distinct export day of the two raw tables (a calendar-sized list)."""
    days = raw_prs.select("export_day").union(raw_issues.select("export_day")).distinct()
    return sorted(str(r[0]) for r in days.where(F.col("export_day").isNotNull()).collect())


def completed_days(spark: SparkSession, wh: Warehouse, job: str) -> set[str]:
    """Days a resumable job recorded as fully loaded."""
    root = wh.progress(job)
    batches = [f"{root}/{name}" for name in list_subfolders(spark, root)
               if path_exists(spark, f"{root}/{name}/{SUCCESS_MARKER}")]
    if not batches:
        return set()
    rows = spark.read.schema("day string").json(batches).distinct().collect()
    return {r[0] for r in rows}


def record_days(spark: SparkSession, wh: Warehouse, job: str, days: Sequence[str]) -> None:
    """Record a finished batch of days with one small write."""
    marker = f"{wh.progress(job)}/batch-{uuid.uuid4().hex[:12]}"
    spark.createDataFrame([(d,) for d in days], "day string").coalesce(1).write.mode("overwrite").json(marker)


def silver_row_counts(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Rows stored per (integrated_at, table_name) in the three silver tables."""
    parts = [
        read_silver(spark, wh, t).groupBy("integrated_at").agg(F.count(F.lit(1)).alias("row_count"))
        .select("integrated_at", F.lit(t).alias("table_name"), "row_count")
        for t in SILVER_TABLES
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def load_missing_days(
    spark: SparkSession,
    wh: Warehouse,
    raw_prs: DataFrame,
    raw_issues: DataFrame,
    days: Sequence[str],
    batch_days: int = BATCH_DAYS,
) -> list[str]:
    """Load those of ``days`` that aren't recorded as loaded, recording each finished batch; return them."""
    loaded = completed_days(spark, wh, LOADED)
    todo = [d for d in days if d not in loaded]
    for start in range(0, len(todo), batch_days):
        batch = todo[start : start + batch_days]
        load_days(spark, wh, batch, raw_prs, raw_issues)
        record_days(spark, wh, LOADED, batch)
    return todo


def backfill_all_days(
    spark: SparkSession, wh: Warehouse, raw_prs: DataFrame, raw_issues: DataFrame, batch_days: int = BATCH_DAYS
) -> DataFrame:
    """Load every export day not yet loaded, then rebuild the gold tables once.

    Each batch of ``batch_days`` days is one staged, checked job per table. A
    finished batch is recorded, so a stopped backfill resumes with the first
    unrecorded day and never loads a day twice into different states.
    """
    days = export_days(raw_prs, raw_issues)
    load_missing_days(spark, wh, raw_prs, raw_issues, days, batch_days)
    rebuild_gold(spark, wh, max(days, default=dt.date.today()))
    return silver_row_counts(spark, wh)


# ---------------------------------------------------------------------------
# Current-state tables: upsert by key, newest version wins.

#: Partitions of a current-state table, and the numbers of a repository that stay together in one.
KEY_BLOCKS, NEIGHBOURS = 256, 100


def _key_block() -> Column:
    """A day mostly touches recent numbers, so neighbouring ones share a partition."""
    neighbours = F.floor(F.col("number") / NEIGHBOURS)
    return F.pmod(F.xxhash64("repo_name", neighbours), F.lit(KEY_BLOCKS)).cast("int")


def _replace_blocks(spark: SparkSession, merged: str, root: str, schema: T.StructType) -> None:
    """Overwrite the partitions of the table under ``root`` that ``merged`` holds."""
    rows = spark.read.schema(T.StructType([*schema.fields, T.StructField("key_block", T.IntegerType())])).parquet(merged)
    (
        rebalanced(rows, "key_block")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("key_block")
        .parquet(root)
    )


def read_current(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The rows of a current-state table (empty if nothing was merged yet)."""
    return _with_blocks(spark, root, schema).drop("key_block")


def _with_blocks(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    with few_listing_tasks(spark):
        return read_partitioned(spark, root, T.StructType([*schema.fields, T.StructField("key_block", T.IntegerType())]))


def merge_current(
    spark: SparkSession, root: str, incoming: DataFrame, schema: T.StructType, tie_break: Sequence[str] = ()
) -> None:
    """Upsert ``incoming`` silver rows by (repo_name, number) into the current-state table under ``root``.

    A row replaces the stored one for its key only when its (updated_at,
    integrated_at, id) is greater, NULL updated_at lowest, so stale resends
    never win and merging the same rows again changes nothing. Only the
    partitions that hold incoming keys are read and replaced. They are first
    written in full next to the table; a merge that was stopped while it
    replaced them is completed from there by the next one. ``incoming`` is
    used twice. :func:`read_current` reads the table.
    """
    merged = f"{root}_merged"
    if path_exists(spark, f"{merged}/{SUCCESS_MARKER}"):
        _replace_blocks(spark, merged, root, schema)
    # At most KEY_BLOCKS numbers.
    touched = [r[0] for r in incoming.select(_key_block()).distinct().collect()]
    if touched:
        stored = _with_blocks(spark, root, schema).where(F.col("key_block").isin(touched))
        order = newest_first("updated_at", "integrated_at", "id", *tie_break)
        both = stored.unionByName(incoming.select(*schema.fieldNames(), _key_block().alias("key_block")))
        latest_per_key(both, ["repo_name", "number"], order).write.mode("overwrite").parquet(merged)
        _replace_blocks(spark, merged, root, schema)
        remove_own_folder(spark, merged)


def merge_days_into_current(
    spark: SparkSession, wh: Warehouse, table: str, days: Sequence[dt.date | str] | None = None
) -> DataFrame:
    """Merge stored silver days of ``table`` (all by default) into its current-state table."""
    schema = SILVER_SCHEMAS[table]
    incoming = read_silver(spark, wh, table, days)
    tie_break = silver.ISSUE_TIE_BREAK if table == ISSUES else silver.PR_TIE_BREAK
    merge_current(spark, wh.current(table), incoming, schema, tie_break)
    return read_current(spark, wh.current(table), schema)


# ---------------------------------------------------------------------------
# Incremental label metrics: bitmaps of each day's numbers, replaced when a day is added again.

LABEL_STATE = T.StructType(
    [
        T.StructField("label_id", T.StringType()),
        T.StructField("label_name", T.StringType()),
        T.StructField("number_range", T.LongType()),
        T.StructField("numbers", T.BinaryType()),
        T.StructField("integrated_at", T.DateType()),
    ]
)


def add_label_day(
    spark: SparkSession, wh: Warehouse, day_labels: DataFrame, days: Sequence[dt.date | str], run_day: dt.date | str
) -> DataFrame:
    """Fold one or more load days of silver label rows into the label metrics.

    The state keeps, for each day and label, bitmaps of the pull-request
    numbers; adding a day again replaces its bitmaps, so a count never rises
    from a repeat. The metrics merge the bitmaps of all days, and neither the
    snapshots nor single numbers are read again.
    """
    writer = StagedWrite(spark, f"{wh.staging}/labelstate-{uuid.uuid4().hex[:8]}")
    try:
        numbers = gold.label_numbers(day_labels, "integrated_at").select(*LABEL_STATE.fieldNames())
        staged = writer.stage(numbers, LABEL_STATE, partition="integrated_at", rebalance=len(days) > 1)
        writer.check(staged, "label_state", day_column="integrated_at", days=days)
        writer.publish_days(staged, wh.state("label_days"), "integrated_at", days)
    finally:
        writer.cleanup()
    counts = gold.counted_numbers(read_partitioned(spark, wh.state("label_days"), LABEL_STATE))
    counts = counts.withColumn("integrated_at", F.lit(str(run_day)).cast("date"))
    return replace_gold(spark, wh, "labels_metrics", conform(counts, schemas.LABEL_METRICS))
