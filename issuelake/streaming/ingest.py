"""Structured Streaming versions of the ingest jobs.

The source is any streaming DataFrame with the pull-request export columns,
for example ``spark.readStream.schema(s).parquet(folder)`` over a folder that
receives one export file set per day. Progress lives in the query's
checkpoint folder, and every sink write is keyed by the micro-batch id, so a
restarted query neither loses nor repeats rows. Late rows are kept: the
results are exact whatever the arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from issuelake import schemas
from issuelake.functions.parsing import parse_instant, repo_from_resource_url
from issuelake.plans import gold, silver
from issuelake.plans.batch import merge_current, read_current
from issuelake.sources.storage import SUCCESS_MARKER, list_subfolders, path_exists

CURRENT_COLUMNS = [
    "id",
    "number",
    "repo_name",
    "state",
    "title",
    "created_at",
    "updated_at",
    "closed_at",
    "merged_at",
    "merged",
    "additions",
    "deletions",
    "integrated_at",
]


def _run(query_writer, available_now: bool) -> StreamingQuery:
    writer = query_writer.trigger(availableNow=True) if available_now else query_writer
    return writer.start()


def _batch_folder(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id}"


def start_pr_ingest(
    source: DataFrame, table_root: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Clean, validate and upsert streamed PR export rows into a current-state table.

    Each micro-batch is merged into the stored table by (repo_name, number),
    which changes nothing when a batch is replayed after a restart. Its
    rejected rows go to the quarantine, in a folder named by the batch id that
    a replay overwrites. :func:`read_current_prs` reads the table.
    """

    def upsert(rows: DataFrame, batch_id: int) -> None:
        rows = rows.persist()
        accepted = silver.silver_pull_requests(rows).persist()
        try:
            merge_current(rows.sparkSession, f"{table_root}/current", accepted, schemas.SILVER_PULL_REQUESTS, silver.PR_TIE_BREAK)
            rejected = silver.prepare_pull_requests(rows).where(F.col("reject_reason").isNotNull()).select(
                "export_day", "export_file", "id", "number", "raw_created_at", F.col("reject_reason").alias("reason")
            )
            rejected.write.mode("overwrite").parquet(_batch_folder(f"{table_root}/quarantine", batch_id))
        finally:
            accepted.unpersist()
            rows.unpersist()

    writer = source.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


def read_current_prs(spark: SparkSession, table_root: str) -> DataFrame:
    """The current-state table: the greatest (updated_at, integrated_at, id) per key."""
    return read_current(spark, f"{table_root}/current", schemas.SILVER_PULL_REQUESTS).select(*CURRENT_COLUMNS)


def start_label_counts(
    source: DataFrame, table_root: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Distinct PR numbers per (label_id, label_name), maintained by the stream.

    Label rows are derived as in the daily label load, and those it would
    reject go to the quarantine with the first missing field. Each micro-batch
    merges its numbers, as bitmaps, with those known before it and writes the
    result in a folder named by the batch id, so a replayed batch changes nothing.
    """

    def fold(rows: DataFrame, batch_id: int) -> None:
        spark = rows.sparkSession
        rows = rows.persist()
        try:
            silver.rejected_label_rows(rows).write.mode("overwrite").parquet(_batch_folder(f"{table_root}/quarantine", batch_id))
            known = _known_numbers(spark, table_root, before=batch_id)
            new = gold.label_numbers(silver.silver_pr_labels(rows))
            merged = gold.merged_numbers(new if known is None else known.unionByName(new))
            merged.write.mode("overwrite").parquet(_batch_folder(f"{table_root}/snapshots", batch_id))
        finally:
            rows.unpersist()

    return _run(source.writeStream.foreachBatch(fold).option("checkpointLocation", checkpoint), available_now)


def _known_numbers(spark: SparkSession, table_root: str, before: int | None = None) -> DataFrame | None:
    """The newest bitmaps of label numbers, or those before a batch."""
    snapshots = f"{table_root}/snapshots"
    batches = [int(name.split("=")[1]) for name in list_subfolders(spark, snapshots) if name.startswith("batch_id=")]
    batches = [b for b in batches if (before is None or b < before) and path_exists(spark, f"{_batch_folder(snapshots, b)}/{SUCCESS_MARKER}")]
    return spark.read.parquet(_batch_folder(snapshots, max(batches))) if batches else None


def read_label_counts(spark: SparkSession, table_root: str) -> DataFrame:
    """The label counts after the latest micro-batch."""
    known = _known_numbers(spark, table_root)
    if known is None:
        return spark.createDataFrame([], "label_id string, label_name string, nb_pull_requests bigint")
    return gold.counted_numbers(known)


def read_rejected_labels(spark: SparkSession, table_root: str) -> DataFrame:
    """The label rows that the stream set aside, with the first missing field as ``reason``."""
    return spark.read.parquet(f"{table_root}/quarantine").drop("batch_id")


def start_hourly_activity(
    source: DataFrame, table_root: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Collect distinct (repo, hour, id, updated_at) versions from the stream.

    Rows of any lateness are accepted: each micro-batch stores its distinct
    versions keyed by the hour window, and :func:`read_hourly_activity`
    counts distinct versions and PRs per window over everything stored.
    """
    events = source.select(
        repo_from_resource_url("url").alias("repo_name"),
        F.col("id"),
        parse_instant("updated_at").alias("event_time"),
    ).where(F.col("repo_name").isNotNull() & F.col("event_time").isNotNull())
    versions = events.select(
        "repo_name", F.window("event_time", "1 hour").start.alias("window_start"), "id", "event_time"
    )

    def store(batch: DataFrame, batch_id: int) -> None:
        batch.distinct().write.mode("overwrite").parquet(_batch_folder(f"{table_root}/versions", batch_id))

    writer = versions.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


def read_hourly_activity(spark: SparkSession, table_root: str) -> DataFrame:
    """Distinct versions and PRs per (repo_name, hourly window_start)."""
    path = f"{table_root}/versions"
    if not path_exists(spark, path):
        return spark.createDataFrame([], "repo_name string, window_start timestamp, versions bigint, prs bigint")
    rows = spark.read.parquet(path)
    return rows.groupBy("repo_name", "window_start").agg(
        F.count_distinct("id", "event_time").alias("versions"), F.count_distinct("id").alias("prs")
    )
