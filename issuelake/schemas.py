"""Record, snapshot and metrics schemas, with their keys and required columns.

Raw records are the objects the code-hosting API sends. Silver tables hold one
typed row per issue or pull request per load day; gold tables are rebuilt from
every loaded day.
"""

from __future__ import annotations

from pyspark.sql import types as T

LABEL = T.StructType(
    [
        T.StructField("default", T.BooleanType()),
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
    ]
)
LABELS = T.ArrayType(LABEL)
MILESTONE = T.StructType(
    [T.StructField("number", T.LongType()), T.StructField("title", T.StringType())]
)
ISSUE_PULL_REQUEST = T.StructType(
    [T.StructField("url", T.StringType()), T.StructField("merged_at", T.StringType())]
)

# Fields of a landed pull-request record that the loads read.
PR_RECORD = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("number", T.LongType()),
        T.StructField("state", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("updated_at", T.StringType()),
        T.StructField("closed_at", T.StringType()),
        T.StructField("merged_at", T.StringType()),
        T.StructField("labels", LABELS),
        T.StructField("milestone", MILESTONE),
        T.StructField("draft", T.BooleanType()),
        T.StructField("merged", T.BooleanType()),
        T.StructField("mergeable_state", T.StringType()),
        T.StructField("additions", T.LongType()),
        T.StructField("deletions", T.LongType()),
    ]
)

# Fields of a landed issue record that the loads read.
ISSUE_RECORD = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("number", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("state_reason", T.StringType()),
        T.StructField("repository_url", T.StringType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("updated_at", T.StringType()),
        T.StructField("closed_at", T.StringType()),
        T.StructField("pull_request", ISSUE_PULL_REQUEST),
        T.StructField("milestone", MILESTONE),
        T.StructField("labels", LABELS),
    ]
)

USER = T.StructType(
    [
        T.StructField("login", T.StringType()),
        T.StructField("id", T.LongType()),
        T.StructField("type", T.StringType()),
    ]
)
GIT_REF = T.StructType(
    [T.StructField("ref", T.StringType()), T.StructField("sha", T.StringType())]
)

# Every top-level field an export record is declared to carry, by entity.
# These are the bronze export tables' columns without the export bookkeeping.
DECLARED_PR_FIELDS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("node_id", T.StringType()),
        T.StructField("number", T.LongType()),
        T.StructField("state", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("user", USER),
        T.StructField("url", T.StringType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("updated_at", T.StringType()),
        T.StructField("closed_at", T.StringType()),
        T.StructField("merged_at", T.StringType()),
        T.StructField("labels", LABELS),
        T.StructField("milestone", MILESTONE),
        T.StructField("draft", T.BooleanType()),
        T.StructField("merged", T.BooleanType()),
        T.StructField("mergeable_state", T.StringType()),
        T.StructField("additions", T.LongType()),
        T.StructField("deletions", T.LongType()),
        T.StructField("changed_files", T.LongType()),
        T.StructField("commits", T.LongType()),
        T.StructField("comments", T.LongType()),
        T.StructField("head", GIT_REF),
        T.StructField("base", GIT_REF),
        T.StructField("merge_commit_sha", T.StringType()),
    ]
)
DECLARED_ISSUE_FIELDS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("node_id", T.StringType()),
        T.StructField("number", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("user", USER),
        T.StructField("state", T.StringType()),
        T.StructField("state_reason", T.StringType()),
        T.StructField("repository_url", T.StringType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("updated_at", T.StringType()),
        T.StructField("closed_at", T.StringType()),
        T.StructField("pull_request", ISSUE_PULL_REQUEST),
        T.StructField("milestone", MILESTONE),
        T.StructField("labels", LABELS),
        T.StructField("comments", T.LongType()),
    ]
)

SILVER_PULL_REQUESTS = T.StructType(
    [
        T.StructField("id", T.LongType(), False),
        T.StructField("number", T.IntegerType(), False),
        T.StructField("repo_name", T.StringType(), False),
        T.StructField("state", T.StringType(), False),
        T.StructField("title", T.StringType(), False),
        T.StructField("body", T.StringType()),
        T.StructField("created_at", T.TimestampType(), False),
        T.StructField("updated_at", T.TimestampType()),
        T.StructField("closed_at", T.TimestampType()),
        T.StructField("merged_at", T.TimestampType()),
        T.StructField("labels", T.StringType()),
        T.StructField("milestone_number", T.LongType()),
        T.StructField("milestone_title", T.StringType()),
        T.StructField("draft", T.BooleanType()),
        T.StructField("merged", T.BooleanType()),
        T.StructField("mergeable_state", T.StringType()),
        T.StructField("additions", T.IntegerType()),
        T.StructField("deletions", T.IntegerType()),
        T.StructField("linked_issue_number_in_comments", T.LongType()),
        T.StructField("integrated_at", T.DateType(), False),
    ]
)

SILVER_ISSUES = T.StructType(
    [
        T.StructField("number", T.IntegerType(), False),
        T.StructField("id", T.LongType(), False),
        T.StructField("title", T.StringType(), False),
        T.StructField("repo_name", T.StringType(), False),
        T.StructField("milestone", T.StringType()),
        T.StructField("labels", T.StringType()),
        T.StructField("pull_request_number", T.LongType()),
        T.StructField("pull_request_merged_at", T.TimestampType()),
        T.StructField("created_at", T.TimestampType(), False),
        T.StructField("state", T.StringType(), False),
        T.StructField("state_reason", T.StringType()),
        T.StructField("closed_at", T.TimestampType()),
        T.StructField("updated_at", T.TimestampType()),
        T.StructField("integrated_at", T.DateType(), False),
    ]
)

SILVER_PR_LABELS = T.StructType(
    [
        T.StructField("pull_requests_id", T.LongType(), False),
        T.StructField("pull_request_number", T.IntegerType(), False),
        T.StructField("repo_name", T.StringType(), False),
        T.StructField("label_id", T.StringType(), False),
        T.StructField("label_name", T.StringType(), False),
        T.StructField("label_default", T.BooleanType()),
        T.StructField("integrated_at", T.DateType(), False),
    ]
)

LABEL_METRICS = T.StructType(
    [
        T.StructField("label_id", T.StringType(), False),
        T.StructField("label_name", T.StringType(), False),
        T.StructField("nb_pull_requests", T.LongType()),
        T.StructField("integrated_at", T.DateType(), False),
    ]
)

PR_METRICS = T.StructType(
    [
        T.StructField("pull_requests_id", T.LongType(), False),
        T.StructField("repo_name", T.StringType()),
        T.StructField("pull_request_title", T.StringType()),
        T.StructField("pull_request_created_at", T.TimestampType()),
        T.StructField("issue_id", T.LongType()),
        T.StructField("issue_number", T.IntegerType()),
        T.StructField("pull_request_number", T.IntegerType()),
        T.StructField("issue_created_at", T.TimestampType()),
        T.StructField("pull_request_merged_at", T.TimestampType()),
        T.StructField("pull_request_state", T.StringType()),
        T.StructField("issue_state", T.StringType()),
        T.StructField("milestone_number", T.LongType()),
        T.StructField("milestone_title", T.StringType()),
        T.StructField("lines_additions", T.IntegerType()),
        T.StructField("lines_deletions", T.IntegerType()),
        T.StructField("total_lines_changed", T.IntegerType()),
        T.StructField("pull_request_lead_time_mins", T.DoubleType()),
        T.StructField("merge_interval", T.DoubleType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

SILVER_KEY = ("repo_name", "number")
PR_METRICS_KEY = ("pull_requests_id",)
LABEL_METRICS_KEY = ("label_id", "label_name")


def required_columns(schema: T.StructType) -> list[str]:
    """Columns a table declares NOT NULL."""
    return [f.name for f in schema.fields if not f.nullable]
