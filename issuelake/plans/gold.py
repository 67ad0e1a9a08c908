"""Gold tables rebuilt from every loaded silver day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from issuelake import schemas
from issuelake.functions.arith import minutes_between
from issuelake.operators.dedup import latest_per_key, newest_first
from issuelake.operators.shaping import conform
from issuelake.plans.silver import ISSUE_TIE_BREAK, current_pull_requests

#: Ties a pull request to its issue record.
RECORD_KEY = ["repo_name", "pull_request_number"]


def issue_records_of_prs(silver_iss: DataFrame) -> DataFrame:
    """The newest issue record of each pull request, keyed by (repo_name, pull_request_number).

    Plain issues carry no pull-request number and are dropped before the
    shuffle. Order: greatest updated_at (NULL lowest), load day, then id.
    """
    linked = silver_iss.where(F.col("pull_request_number").isNotNull())
    return latest_per_key(
        linked,
        RECORD_KEY,
        newest_first("updated_at", "integrated_at", "id", *ISSUE_TIE_BREAK),
    )


def pr_metrics(silver_prs: DataFrame, silver_iss: DataFrame) -> DataFrame:
    """One row per pull request with its issue record, size and durations.

    Both sides are reduced to one version per key before the join, so a pull
    request seen on many days joins exactly one issue row. The left join keeps
    pull requests without an issue record, with NULL issue columns.
    """
    return joined_metrics(numbered(current_pull_requests(silver_prs)), issue_records_of_prs(silver_iss))


def numbered(prs: DataFrame) -> DataFrame:
    """Pull requests with ``pull_request_number``, of the type that issue records have it in."""
    return prs.withColumn("pull_request_number", F.col("number").cast("bigint"))


def joined_metrics(prs: DataFrame, records: DataFrame) -> DataFrame:
    """The metrics of numbered current pull requests, each with its issue record if it has one."""
    same = [F.col(f"pr.{key}") == F.col(f"iss.{key}") for key in RECORD_KEY]
    joined = prs.alias("pr").join(records.alias("iss"), same, "left")
    return conform(joined.select(*metrics_columns()), schemas.PR_METRICS)


def metrics_columns() -> list[Column]:
    """The metrics of a pull request ``pr`` that is joined to its issue record ``iss``."""
    return [
        F.col("pr.id").alias("pull_requests_id"),
        F.col("pr.repo_name").alias("repo_name"),
        F.col("pr.title").alias("pull_request_title"),
        F.col("pr.created_at").alias("pull_request_created_at"),
        F.col("iss.id").alias("issue_id"),
        F.col("iss.number").alias("issue_number"),
        F.col("pr.number").alias("pull_request_number"),
        F.col("iss.created_at").alias("issue_created_at"),
        F.col("pr.merged_at").alias("pull_request_merged_at"),
        F.col("pr.state").alias("pull_request_state"),
        F.col("iss.state").alias("issue_state"),
        F.col("pr.milestone_number").alias("milestone_number"),
        F.col("pr.milestone_title").alias("milestone_title"),
        F.col("pr.additions").alias("lines_additions"),
        F.col("pr.deletions").alias("lines_deletions"),
        (F.col("pr.additions").cast("bigint") + F.col("pr.deletions").cast("bigint")).alias("total_lines_changed"),
        minutes_between(F.col("pr.created_at"), F.col("pr.closed_at")).alias("pull_request_lead_time_mins"),
        minutes_between(F.col("iss.created_at"), F.col("pr.merged_at")).alias("merge_interval"),
        F.col("pr.updated_at").alias("updated_at"),
    ]


def label_metrics(silver_labels: DataFrame, run_day: dt.date | str) -> DataFrame:
    """Distinct pull-request numbers per (label_id, label_name) over all loaded days.

    A renamed label keeps its id and gives one row per name. Spark plans the
    distinct count as two aggregations with map-side combining, so a popular
    label is never counted in a single task.
    """
    counts = silver_labels.groupBy("label_id", "label_name").agg(
        F.count_distinct("pull_request_number").alias("nb_pull_requests")
    )
    return conform(
        counts.withColumn("integrated_at", F.lit(str(run_day)).cast("date")), schemas.LABEL_METRICS
    )


def label_numbers(silver_labels: DataFrame, *keys: str) -> DataFrame:
    """The pull-request numbers of each label as bitmaps, one row per label and range of 32,768 numbers.

    Bitmaps of the same label and range merge, so numbers that arrive again
    don't count again. Further ``keys`` keep bitmaps apart, such as by day.
    """
    position = F.bitmap_bit_position("pull_request_number")
    return silver_labels.groupBy("label_id", "label_name", F.bitmap_bucket_number("pull_request_number").alias("number_range"), *keys).agg(
        F.bitmap_construct_agg(position).alias("numbers")
    )


def merged_numbers(numbers: DataFrame) -> DataFrame:
    """One bitmap per label and range, with the numbers of all its rows."""
    return numbers.groupBy("label_id", "label_name", "number_range").agg(F.bitmap_or_agg("numbers").alias("numbers"))


def counted_numbers(numbers: DataFrame) -> DataFrame:
    """Distinct pull-request numbers per (label_id, label_name) from bitmaps."""
    return merged_numbers(numbers).groupBy("label_id", "label_name").agg(F.sum(F.bitmap_count("numbers")).alias("nb_pull_requests"))
