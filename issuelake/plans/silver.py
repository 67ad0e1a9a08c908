"""Silver snapshots: typed, validated and deduplicated rows per load day.

The functions here are pure ``DataFrame -> DataFrame`` plans over raw export
rows. They accept any number of export days at once: deduplication is keyed by
the load day as well, so running them over the whole export history gives
exactly the union of running them day by day, in a single shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from issuelake import schemas
from issuelake.functions.parsing import (
    labels_json,
    linked_issue_number,
    parse_instant,
    pr_number_from_url,
    repo_from_repository_url,
    repo_from_resource_url,
)
from issuelake.operators.dedup import latest_per_key, newest_first
from issuelake.operators.shaping import conform

# Quarantine reasons, in the order they are tested.
REJECT_REASONS = [
    "missing_id",
    "missing_number",
    "missing_repo_name",
    "missing_title",
    "missing_state",
    "bad_created_at",
]


def _reject_reason() -> Column:
    return (
        F.when(F.col("id").isNull(), "missing_id")
        .when(F.col("number").try_cast("int").isNull(), "missing_number")
        .when(F.col("repo_name").isNull(), "missing_repo_name")
        .when(F.col("title").isNull(), "missing_title")
        .when(F.col("state").isNull(), "missing_state")
        .when(F.col("created_at").isNull(), "bad_created_at")
    )


def prepare_pull_requests(raw: DataFrame) -> DataFrame:
    """Parse raw pull-request rows: repository, instants, milestone, closing reference.

    Keeps the labels array and author for the analyses, and adds
    ``reject_reason`` (NULL for rows the silver load accepts).
    """
    parsed = raw.select(
        F.col("export_day"),
        F.col("export_file"),
        F.col("id"),
        F.col("number"),
        repo_from_resource_url("url").alias("repo_name"),
        F.col("state"),
        F.col("title"),
        F.col("body"),
        F.col("user"),
        parse_instant("created_at").alias("created_at"),
        parse_instant("updated_at").alias("updated_at"),
        parse_instant("closed_at").alias("closed_at"),
        parse_instant("merged_at").alias("merged_at"),
        F.col("created_at").alias("raw_created_at"),
        F.col("updated_at").alias("raw_updated_at"),
        F.col("labels"),
        F.col("milestone.number").alias("milestone_number"),
        F.col("milestone.title").alias("milestone_title"),
        F.col("draft"),
        F.col("merged"),
        F.col("mergeable_state"),
        F.col("additions"),
        F.col("deletions"),
        linked_issue_number("body").alias("linked_issue_number_in_comments"),
    )
    return parsed.withColumn("reject_reason", _reject_reason())


def prepare_issues(raw: DataFrame) -> DataFrame:
    """Parse raw issue rows: repository, linked PR number, instants; adds ``reject_reason``."""
    parsed = raw.select(
        F.col("export_day"),
        F.col("export_file"),
        F.col("number"),
        F.col("id"),
        F.col("title"),
        F.col("body"),
        repo_from_repository_url("repository_url").alias("repo_name"),
        F.col("milestone"),
        F.col("labels"),
        pr_number_from_url(F.col("pull_request.url")).alias("pull_request_number"),
        parse_instant(F.col("pull_request.merged_at")).alias("pull_request_merged_at"),
        parse_instant("created_at").alias("created_at"),
        F.col("state"),
        F.col("state_reason"),
        parse_instant("closed_at").alias("closed_at"),
        parse_instant("updated_at").alias("updated_at"),
        F.col("created_at").alias("raw_created_at"),
        F.col("updated_at").alias("raw_updated_at"),
    )
    return parsed.withColumn("reject_reason", _reject_reason())


# Rows that tie on the version order (same key, update time and id) can
# still differ in content. These small columns, compared descending, pick
# the same row on every run; long text is left out so that queries which do
# not need the body never read it. Rows equal in all of them may differ only
# in body or labels, and either may be kept.
PR_TIE_BREAK = [
    "additions",
    "deletions",
    "title",
    "state",
    "mergeable_state",
    "draft",
    "merged",
    "closed_at",
    "merged_at",
    "milestone_number",
    "milestone_title",
    "created_at",
]
ISSUE_TIE_BREAK = [
    "pull_request_number",
    "pull_request_merged_at",
    "title",
    "state",
    "state_reason",
    "closed_at",
    "created_at",
]


def _latest_per_day(valid: DataFrame, tie_break: list[str]) -> DataFrame:
    """One row per (load day, repo_name, number): newest updated_at, then greatest id."""
    return latest_per_key(
        valid, ["integrated_at", "repo_name", "number"], newest_first("updated_at", "id", *tie_break, "export_file")
    )


def silver_pull_requests(raw: DataFrame) -> DataFrame:
    """Silver pull requests for every export day present in ``raw``.

    Rejected rows are left out; each day keeps one row per (repo_name, number).
    """
    valid = (
        prepare_pull_requests(raw)
        .where(F.col("reject_reason").isNull())
        .withColumn("integrated_at", F.col("export_day"))
        .drop("export_day", "user", "raw_created_at", "raw_updated_at", "reject_reason")
    )
    latest = _latest_per_day(valid, PR_TIE_BREAK).withColumn("labels", labels_json("labels"))
    return conform(latest, schemas.SILVER_PULL_REQUESTS)


def silver_issues(raw: DataFrame) -> DataFrame:
    """Silver issues for every export day present in ``raw``."""
    valid = (
        prepare_issues(raw)
        .where(F.col("reject_reason").isNull())
        .withColumn("integrated_at", F.col("export_day"))
        .drop("export_day", "raw_created_at", "raw_updated_at", "reject_reason")
    )
    latest = (
        _latest_per_day(valid, ISSUE_TIE_BREAK)
        .withColumn("milestone", labels_json("milestone"))
        .withColumn("labels", labels_json("labels"))
    )
    return conform(latest, schemas.SILVER_ISSUES)


def label_rows(raw: DataFrame) -> DataFrame:
    """Every label of every raw pull-request row, before quarantine.

    No deduplication: exact copies and repeats within one array all count.
    """
    rows = raw.select(
        F.col("export_day").alias("integrated_at"),
        F.col("id").alias("pull_requests_id"),
        F.col("number").alias("pull_request_number"),
        repo_from_resource_url("url").alias("repo_name"),
        F.explode(F.col("labels")).alias("__label"),
    )
    return rows.select(
        "pull_requests_id",
        "pull_request_number",
        "repo_name",
        F.col("__label.id").cast("string").alias("label_id"),
        F.col("__label.name").alias("label_name"),
        F.col("__label.default").alias("label_default"),
        "integrated_at",
    )


def silver_pr_labels(raw: DataFrame) -> DataFrame:
    """Silver label assignments for every export day in ``raw``, rejected rows left out."""
    required = schemas.required_columns(schemas.SILVER_PR_LABELS)
    rows = label_rows(raw)
    for c in required:
        rows = rows.where(F.col(c).isNotNull())
    return conform(rows, schemas.SILVER_PR_LABELS)


def rejected_label_rows(raw: DataFrame) -> DataFrame:
    """Label rows the silver load sets aside, with the first missing column as ``reason``."""
    required = schemas.required_columns(schemas.SILVER_PR_LABELS)
    reason = None
    for c in required:
        test = F.col(c).isNull()
        reason = F.when(test, f"missing_{c}") if reason is None else reason.when(test, f"missing_{c}")
    rows = label_rows(raw).withColumn("reason", reason).where(F.col("reason").isNotNull())
    return rows.select(
        "integrated_at", "pull_requests_id", "pull_request_number", "repo_name", "label_id", "label_name", "reason"
    )


def current_pull_requests(silver_prs: DataFrame) -> DataFrame:
    """The newest version of each pull request id across all loaded days.

    Order: greatest updated_at (NULL lowest), then greatest load day.
    """
    return latest_per_key(silver_prs, ["id"], newest_first("updated_at", "integrated_at", *PR_TIE_BREAK))


def current_authors(raw: DataFrame) -> DataFrame:
    """The current version of each pull request id as in :func:`current_pull_requests`, with the ``user`` of its raw row."""
    valid = prepare_pull_requests(raw).where(F.col("reject_reason").isNull()).withColumn("integrated_at", F.col("export_day"))
    return latest_per_key(_latest_per_day(valid, PR_TIE_BREAK), ["id"], newest_first("updated_at", "integrated_at", *PR_TIE_BREAK))


def newest_pull_requests_by_number(silver_prs: DataFrame) -> DataFrame:
    """The newest version of each (repo_name, number) pull request across all loaded days."""
    return latest_per_key(
        silver_prs, ["repo_name", "number"], newest_first("updated_at", "integrated_at", "id", *PR_TIE_BREAK)
    )


def current_issues(silver_iss: DataFrame) -> DataFrame:
    """The newest version of each (repo_name, number) issue across all loaded days."""
    return latest_per_key(
        silver_iss, ["repo_name", "number"], newest_first("updated_at", "integrated_at", "id", *ISSUE_TIE_BREAK)
    )


def current_raw_pull_requests(raw: DataFrame) -> DataFrame:
    """For each PR id, the raw export row that is its current version.

    Rows without a parseable repository or a number are ignored. Order:
    greatest parsed updated_at (NULL lowest), then latest export day. The
    result keeps the raw labels array and author next to parsed times.
    """
    prepared = prepare_pull_requests(raw).where(
        F.col("id").isNotNull() & F.col("repo_name").isNotNull() & F.col("number").isNotNull()
    )
    return latest_per_key(prepared, ["id"], newest_first("updated_at", "export_day", *PR_TIE_BREAK, "export_file"))


def current_raw_issues(raw: DataFrame) -> DataFrame:
    """For each (repo_name, number), the raw issue row that is its current version.

    Rows without a parseable repository or a number are ignored. Order:
    greatest parsed updated_at (NULL lowest), latest export day, then id.
    Keeps the body and the labels array.
    """
    prepared = prepare_issues(raw).where(F.col("repo_name").isNotNull() & F.col("number").isNotNull())
    return latest_per_key(
        prepared, ["repo_name", "number"], newest_first("updated_at", "export_day", "id", *ISSUE_TIE_BREAK, "export_file")
    )
