"""Data-quality reports over the raw exports and the silver snapshots.

Each report is a query returning the offending keys or counts. All of them are
aggregations with map-side combining or per-key windows, so a repository that
holds a large share of the rows is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from issuelake import schemas
from issuelake.functions.parsing import parse_instant
from issuelake.plans import silver

PULL_REQUESTS = "pull_requests"
ISSUES = "issues"

REQUIRED_FIELDS = ["id", "number", "repo_name", "title", "state", "created_at"]


def _both(raw_prs: DataFrame, raw_issues: DataFrame) -> DataFrame:
    """Parsed raw rows of both entities with the columns the checks share."""
    cols = [
        "export_day",
        "export_file",
        "id",
        "number",
        "repo_name",
        "title",
        "state",
        "created_at",
        "updated_at",
        "closed_at",
        "raw_created_at",
        "raw_updated_at",
    ]
    prs = silver.prepare_pull_requests(raw_prs).select(F.lit(PULL_REQUESTS).alias("entity"), *cols)
    iss = silver.prepare_issues(raw_issues).select(F.lit(ISSUES).alias("entity"), *cols)
    return prs.unionByName(iss)


def validate_required_fields(raw_prs: DataFrame, raw_issues: DataFrame) -> DataFrame:
    """Raw rows per (entity, export_day, field_name) missing a required silver field.

    created_at counts as missing when NULL, empty or not an ISO-8601 instant.
    """
    rows = _both(raw_prs, raw_issues)
    counts = rows.groupBy("entity", "export_day").agg(
        *[F.count_if(F.col(c).isNull()).alias(c) for c in REQUIRED_FIELDS]
    )
    long = counts.unpivot(["entity", "export_day"], REQUIRED_FIELDS, "field_name", "missing_rows")
    return long.where(F.col("missing_rows") > 0).select(
        "entity", "export_day", "field_name", F.col("missing_rows").cast("bigint")
    )


def find_duplicate_keys(raw_prs: DataFrame, raw_issues: DataFrame) -> DataFrame:
    """(entity, export_day, repo_name, number) keys sent more than once in one day."""
    rows = _both(raw_prs, raw_issues).where(F.col("repo_name").isNotNull() & F.col("number").isNotNull())
    grouped = rows.groupBy("entity", "export_day", "repo_name", "number").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("raw_updated_at").alias("versions"),
    )
    return grouped.where(F.col("records") > 1).select(
        "entity", "export_day", "repo_name", F.col("number").cast("bigint"), "records", "versions"
    )


def _rules(*pairs: tuple[str, Column]) -> Column:
    """An array of the names of the rules whose condition is true."""
    arr = F.array(*[F.when(cond, F.lit(name)) for name, cond in pairs])
    return F.filter(arr, lambda x: x.isNotNull())


def check_export_day_bounds(raw_prs: DataFrame, raw_issues: DataFrame) -> DataFrame:
    """Raw rows whose times are impossible for their export day, one row per broken rule.

    future_update: updated at or after 00:00 UTC of the next day;
    created_after_update; closed_before_created. Unparseable times break nothing.
    """
    rows = _both(raw_prs, raw_issues)
    next_day_start = (F.unix_date(F.col("export_day")).cast("bigint") + F.lit(1)) * F.lit(86400)
    flagged = rows.select(
        "entity",
        "export_day",
        "export_file",
        F.col("id").cast("bigint").alias("id"),
        F.col("number").cast("bigint").alias("number"),
        _rules(
            ("future_update", F.unix_seconds("updated_at") >= next_day_start),
            ("created_after_update", F.col("created_at") > F.col("updated_at")),
            ("closed_before_created", F.col("closed_at") < F.col("created_at")),
        ).alias("rules"),
    )
    return flagged.select(
        "entity", "export_day", "export_file", "id", "number", F.explode("rules").alias("rule")
    )


def state_consistency_violations(silver_prs: DataFrame) -> DataFrame:
    """Silver PR versions whose state, close and merge fields contradict each other."""
    state = F.lower(F.col("state"))
    flagged = silver_prs.select(
        "integrated_at",
        "repo_name",
        "number",
        _rules(
            ("closed_without_time", (state == "closed") & F.col("closed_at").isNull()),
            ("open_with_close_time", (state == "open") & F.col("closed_at").isNotNull()),
            ("merged_without_time", F.col("merged").eqNullSafe(True) & F.col("merged_at").isNull()),
            (
                "merge_time_not_merged",
                F.col("merged_at").isNotNull() & ~F.coalesce(F.col("merged"), F.lit(False)),
            ),
            ("merged_after_close", F.col("merged_at") > F.col("closed_at")),
        ).alias("rules"),
    )
    return flagged.select("integrated_at", "repo_name", "number", F.explode("rules").alias("rule"))


def negative_merge_intervals(metrics: DataFrame) -> DataFrame:
    """Pull requests merged before their joined issue record was created."""
    return metrics.where(F.col("merge_interval") < 0).select(
        "pull_requests_id",
        "repo_name",
        "pull_request_number",
        "issue_created_at",
        "pull_request_merged_at",
        "merge_interval",
    )


def exact_duplicate_records(raw_prs: DataFrame, raw_issues: DataFrame) -> DataFrame:
    """Per (entity, export_day): rows, distinct rows (all columns compared) and copies."""
    parts = []
    for entity, raw in ((PULL_REQUESTS, raw_prs), (ISSUES, raw_issues)):
        distinct_rows = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("__n"))
        parts.append(
            distinct_rows.groupBy("export_day").agg(
                F.sum("__n").alias("records"), F.count(F.lit(1)).alias("distinct_records")
            ).select(F.lit(entity).alias("entity"), "export_day", "records", "distinct_records")
        )
    both = parts[0].unionByName(parts[1])
    return both.select(
        "entity",
        "export_day",
        F.col("records").cast("bigint"),
        F.col("distinct_records").cast("bigint"),
        (F.col("records") - F.col("distinct_records")).cast("bigint").alias("duplicate_records"),
    )


def late_stale_records(raw_prs: DataFrame, raw_issues: DataFrame) -> DataFrame:
    """Per (entity, export_day): rows, rows that arrived late and stale resends.

    Late: the export day is after the UTC date of updated_at. Stale: an
    earlier export day already carried a greater updated_at for the key.
    """
    rows = _both(raw_prs, raw_issues).where(
        F.col("repo_name").isNotNull() & F.col("number").isNotNull() & F.col("updated_at").isNotNull()
    )
    earlier = (
        Window.partitionBy("entity", "repo_name", "number")
        .orderBy(F.unix_date("export_day"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    updated_day = F.to_date(F.col("updated_at"))
    marked = rows.select(
        "entity",
        "export_day",
        (F.col("export_day") > updated_day).alias("late"),
        (F.max("updated_at").over(earlier) > F.col("updated_at")).alias("stale"),
    )
    return marked.groupBy("entity", "export_day").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if("late").alias("late_records"),
        F.count_if(F.coalesce(F.col("stale"), F.lit(False))).alias("stale_records"),
    )


def label_name_conflicts(raw_prs: DataFrame, raw_issues: DataFrame) -> DataFrame:
    """Label ids seen under two or more exact names, names sorted by code point."""
    labels = raw_prs.select(F.explode("labels").alias("l")).unionByName(
        raw_issues.select(F.explode("labels").alias("l"))
    )
    named = labels.select(F.col("l.id").alias("label_id"), F.col("l.name").alias("name")).where(
        F.col("label_id").isNotNull() & F.col("name").isNotNull()
    )
    grouped = named.groupBy("label_id").agg(F.array_sort(F.collect_set("name")).alias("names"))
    return grouped.where(F.size("names") >= 2).select(
        "label_id", F.size("names").cast("bigint").alias("name_count"), "names"
    )


#: Days before an export day whose volumes say what is usual.
USUAL_DAYS = 7


def audit_daily_loads(raw_prs: DataFrame, raw_issues: DataFrame) -> DataFrame:
    """What each day's export brought, what its load set aside, replaced and stored, and odd volumes.

    Every calendar day between an entity's first and last export is listed. A
    day is suspicious with less than half or more than twice the median volume
    of the seven days before it.
    """
    return _audit(PULL_REQUESTS, silver.prepare_pull_requests(raw_prs)).unionByName(
        _audit(ISSUES, silver.prepare_issues(raw_issues))
    )


def _audit(entity: str, prepared: DataFrame) -> DataFrame:
    valid_key = F.when(F.col("reject_reason").isNull(), F.struct("repo_name", "number"))
    counts = prepared.where(F.col("export_day").isNotNull()).groupBy("export_day").agg(
        F.count("*").alias("read_rows"),
        F.count("reject_reason").alias("quarantined_rows"),
        F.count_distinct(valid_key).alias("stored_rows"),
    )
    every_day = counts.agg(F.explode(F.sequence(F.min("export_day"), F.max("export_day"))).alias("export_day"))
    days = every_day.join(counts, "export_day", "left").fillna(0).withColumn("entity", F.lit(entity))
    # One row per calendar day, so one task can hold an entity's days.
    week_before = Window.partitionBy("entity").orderBy("export_day").rowsBetween(-USUAL_DAYS, -1)
    volumes = days.withColumn("before", F.array_sort(F.collect_list("read_rows").over(week_before)))
    n = F.size("before")
    middle = F.get("before", F.floor((n - 1) / 2).cast("int")) + F.get("before", F.floor(n / 2).cast("int"))
    audited = volumes.withColumn("usual_rows", F.when(n > 0, middle / 2))
    odd = (F.col("read_rows") * 2 < F.col("usual_rows")) | (F.col("read_rows") > F.col("usual_rows") * 2)
    return audited.select(
        "entity", "export_day", "read_rows", "quarantined_rows",
        (F.col("read_rows") - F.col("quarantined_rows") - F.col("stored_rows")).alias("superseded_rows"),
        "stored_rows", "usual_rows", F.coalesce(odd, F.lit(False)).alias("suspicious"),
    )


def _label_ids(labels: str) -> Column:
    ids = F.transform(F.from_json(labels, schemas.LABELS), lambda x: x["id"])
    known = F.array_sort(F.array_distinct(F.filter(ids, lambda x: x.isNotNull())))
    return F.coalesce(known, F.array().cast("array<bigint>"))


def reconcile_prs_with_issue_records(prs: DataFrame, issues: DataFrame) -> DataFrame:
    """Fields on which a pull request and its issue record disagree, one row each.

    Both tables hold the newest version per (repo_name, number). ``newer``
    names the side that was updated later, which is the one to trust.
    """
    milestone = F.get_json_object("milestone", "$.number").cast("long")
    sides = [
        prs.select(
            "repo_name", "number",
            F.struct(
                "id", "updated_at", "title", F.lower("state").alias("state"), "closed_at", "merged_at",
                F.col("milestone_number").alias("milestone"), _label_ids("labels").alias("labels"),
            ).alias("pr"),
        ),
        issues.select(
            "repo_name", "number",
            F.struct(
                "id", "updated_at", "title", F.lower("state").alias("state"), "closed_at",
                F.col("pull_request_merged_at").alias("merged_at"), milestone.alias("milestone"), _label_ids("labels").alias("labels"),
            ).alias("issue"),
        ),
    ]
    fields = ["title", "state", "closed_at", "merged_at", "milestone", "labels"]
    differing = F.array_compact(
        F.array(*[F.when(~F.col(f"pr.{f}").eqNullSafe(F.col(f"issue.{f}")), F.lit(f)) for f in fields])
    )
    pr_time, issue_time = F.col("pr.updated_at"), F.col("issue.updated_at")
    newer = F.when(pr_time > issue_time, "pull_request").when(pr_time < issue_time, "issue").when(pr_time == issue_time, "same")
    return sides[0].join(sides[1], ["repo_name", "number"]).select(
        "repo_name", "number", F.explode(differing).alias("field"),
        F.col("pr.id").alias("pull_requests_id"), F.col("issue.id").alias("issue_id"),
        pr_time.alias("pr_updated_at"), issue_time.alias("issue_updated_at"), newer.alias("newer"),
    )


#: Raw fields of each entity that must be times, and those that must fit an int.
TIME_FIELDS = {
    "pull_requests": {c: c for c in ("created_at", "updated_at", "closed_at", "merged_at")},
    "issues": {**{c: c for c in ("created_at", "updated_at", "closed_at")}, "pull_request_merged_at": "pull_request.merged_at"},
}
INT_FIELDS = {"pull_requests": ("number", "additions", "deletions"), "issues": ("number",)}


def lost_field_values(raw_prs: DataFrame, raw_issues: DataFrame) -> DataFrame:
    """Every raw value that the silver loads turn into NULL, as it does not fit the declared type.

    One row per raw row and such value, so exact copies repeat.
    """

    def lost(name: str, raw: str, fits: Column) -> Column:
        value = F.struct(F.lit(name).alias("field_name"), F.col(raw).cast("string").alias("raw_value"))
        return F.when(F.col(raw).isNotNull() & fits.isNull(), value)

    parts = []
    for entity, rows in (("pull_requests", raw_prs), ("issues", raw_issues)):
        found = [lost(name, raw, parse_instant(raw)) for name, raw in TIME_FIELDS[entity].items()]
        found += [lost(name, name, F.col(name).try_cast("int")) for name in INT_FIELDS[entity]]
        parts.append(rows.select(F.lit(entity).alias("entity"), "export_day", "export_file", "id", F.inline(F.array_compact(F.array(*found)))))
    return parts[0].unionByName(parts[1])
