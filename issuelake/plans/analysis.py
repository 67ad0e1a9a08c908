"""Analyses of pull requests, labels, authors and issues.

Inputs are the gold metrics (:func:`issuelake.plans.gold.pr_metrics`), the
current silver versions (:func:`issuelake.plans.silver.current_pull_requests`
and :func:`~issuelake.plans.silver.current_issues`) or the current raw rows
(:func:`~issuelake.plans.silver.current_raw_pull_requests`). Every analysis is
an aggregation with map-side combining; windows only ever run over
already-aggregated rows or with a per-group row limit, so a repository holding
a large share of the data is not funnelled into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from issuelake.functions.arith import hours_between, round_ratio, seconds_between
from issuelake.functions.parsing import linked_issue_number, parse_instant, repo_from_resource_url
from issuelake.operators.graph import connected_components
from issuelake.operators.quantiles import with_quantiles
from issuelake.operators.stats import share_of_group
from issuelake.plans.reports import label_distribution, milestone_lines
from issuelake.session import written

# ---------------------------------------------------------------------------
# Over the pull-request metrics table.


def milestone_lines_by_repo(metrics: DataFrame) -> DataFrame:
    """Mean and exact median total lines per (repo_name, milestone)."""
    return milestone_lines(metrics, by_repo=True)


def lead_time_by_repo(metrics: DataFrame) -> DataFrame:
    """Per repository: PRs, closed PRs, mean and exact median hours open (unrounded)."""
    hours = F.col("pull_request_lead_time_mins") / F.lit(60.0)
    metrics = written(metrics.select("repo_name", "pull_request_lead_time_mins"), "lead-times")
    grouped = metrics.groupBy("repo_name").agg(
        F.count(F.lit(1)).alias("prs"),
        F.count("pull_request_lead_time_mins").alias("closed_prs"),
        F.avg(hours).alias("mean_open_hours"),
    )
    return with_quantiles(grouped, metrics, ["repo_name"], hours, [0.5], ["median_open_hours"])


def lead_time_percentiles(metrics: DataFrame) -> DataFrame:
    """Exact 50th, 90th and 99th percentile of hours open per repository."""
    hours = F.col("pull_request_lead_time_mins") / F.lit(60.0)
    closed = metrics.where(F.col("pull_request_lead_time_mins").isNotNull())
    closed = written(closed.select("repo_name", "pull_request_lead_time_mins"), "lead-times")
    counts = closed.groupBy("repo_name").agg(F.count(F.lit(1)).alias("closed_prs"))
    return with_quantiles(
        counts, closed, ["repo_name"], hours, [0.5, 0.9, 0.99], ["p50_hours", "p90_hours", "p99_hours"]
    )


def approx_lead_time_quantiles(metrics: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate hour percentiles per repository with bounded memory per group.

    ``percentile_approx`` keeps a fixed-size summary per group, so a
    repository with a very long history costs no more memory than a small
    one. With the default accuracy the rank error is at most 1/10000.
    """
    hours = F.col("pull_request_lead_time_mins") / F.lit(60.0)
    closed = metrics.where(F.col("pull_request_lead_time_mins").isNotNull())
    agg = closed.groupBy("repo_name").agg(
        F.count(F.lit(1)).alias("closed_prs"),
        F.percentile_approx(hours, [0.5, 0.9, 0.99], accuracy).alias("p"),
    )
    return agg.select(
        "repo_name",
        "closed_prs",
        F.col("p")[0].alias("p50_hours"),
        F.col("p")[1].alias("p90_hours"),
        F.col("p")[2].alias("p99_hours"),
    )


def _month(c: str):
    return F.date_format(F.col(c), "yyyy-MM")


def merge_rate_by_repo_month(metrics: DataFrame) -> DataFrame:
    """Share of PRs merged per repository and UTC creation month, unrounded."""
    rows = metrics.where(F.col("pull_request_created_at").isNotNull())
    agg = rows.groupBy("repo_name", _month("pull_request_created_at").alias("month")).agg(
        F.count(F.lit(1)).alias("created"), F.count("pull_request_merged_at").alias("merged")
    )
    return agg.withColumn("merge_rate", F.col("merged") / F.col("created"))


def pr_size_buckets(metrics: DataFrame) -> DataFrame:
    """PRs per repository and size bucket of total lines changed."""
    t = F.col("total_lines_changed")
    bucket = (
        F.when(t.isNull(), "unknown")
        .when(t < 10, "XS")
        .when(t < 50, "S")
        .when(t < 250, "M")
        .when(t < 1000, "L")
        .otherwise("XL")
    )
    return metrics.groupBy("repo_name", bucket.alias("size_bucket")).agg(F.count(F.lit(1)).alias("prs"))


def pr_size_outliers(metrics: DataFrame, threshold: float = 3.5, min_rows: int = 5) -> DataFrame:
    """PRs whose total lines have |robust z| > ``threshold`` within their repository.

    robust_z = (total - median) / (1.4826 * MAD). The median and the median
    absolute deviation are exact per-repository quantiles computed without
    gathering a repository's values in one task, joined back on the
    repository; adaptive execution broadcasts the per-repository rows when
    small and splits a skewed repository otherwise.
    """
    sized = metrics.where(F.col("total_lines_changed").isNotNull()).select(
        "pull_requests_id", "repo_name", "total_lines_changed"
    )
    sized = written(sized, "pull-request-sizes")
    counts = sized.groupBy("repo_name").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_rows)
    med = with_quantiles(counts, sized, ["repo_name"], "total_lines_changed", [0.5], ["m"])
    with_med = sized.join(med, "repo_name")
    deviation = F.abs(F.col("total_lines_changed") - F.col("m"))
    mad = with_quantiles(med.select("repo_name"), with_med, ["repo_name"], deviation, [0.5], ["mad"]).where(
        F.col("mad") > 0
    )
    scored = with_med.join(mad, "repo_name").withColumn(
        "robust_z", (F.col("total_lines_changed") - F.col("m")) / (F.lit(1.4826) * F.col("mad"))
    )
    return scored.where(F.abs(F.col("robust_z")) > threshold).select(
        "pull_requests_id", "repo_name", "total_lines_changed", "robust_z"
    )


def prs_without_issue_record(metrics: DataFrame) -> DataFrame:
    """PRs that no issue record in any snapshot matches."""
    return metrics.where(F.col("issue_id").isNull()).select(
        "pull_requests_id", "repo_name", "pull_request_number", "pull_request_created_at"
    )


def repo_month_rollup(metrics: DataFrame) -> DataFrame:
    """PRs created and merged per (repository, month), per repository and in total."""
    rows = metrics.where(F.col("pull_request_created_at").isNotNull()).withColumn(
        "month", _month("pull_request_created_at")
    )
    agg = rows.rollup("repo_name", "month").agg(
        F.count(F.lit(1)).alias("created"),
        F.count("pull_request_merged_at").alias("merged"),
        F.grouping_id().alias("gid"),
    )
    level = F.when(F.col("gid") == 0, "repo_month").when(F.col("gid") == 1, "repo").otherwise("total")
    return agg.select(level.alias("level"), "repo_name", "month", "created", "merged")


def dense_rank_desc(df: DataFrame, value: str, name: str) -> DataFrame:
    """Dense rank of ``value`` descending over the whole table, without a global sort.

    Only the distinct values are ranked: counts that sum to at most N rows
    take at most sqrt(2N) distinct values, so this small table is sorted in
    one task and broadcast back.
    """
    ranks = df.select(value).distinct().withColumn(
        name, F.dense_rank().over(Window.orderBy(F.col(value).desc()))
    )
    return df.join(F.broadcast(ranks), value)


def repo_activity_ranking(metrics: DataFrame, current_iss: DataFrame) -> DataFrame:
    """Repositories ranked by PR volume, with merged PRs and plain issues."""
    prs = metrics.groupBy("repo_name").agg(
        F.count(F.lit(1)).alias("prs"), F.count("pull_request_merged_at").alias("merged_prs")
    )
    plain = (
        current_iss.where(F.col("pull_request_number").isNull())
        .groupBy("repo_name")
        .agg(F.count(F.lit(1)).alias("plain_issues"))
    )
    both = prs.join(plain, "repo_name", "full_outer").select(
        "repo_name",
        F.coalesce("prs", F.lit(0)).cast("bigint").alias("prs"),
        F.coalesce("merged_prs", F.lit(0)).cast("bigint").alias("merged_prs"),
        F.coalesce("plain_issues", F.lit(0)).cast("bigint").alias("plain_issues"),
    )
    ranked = dense_rank_desc(both, "prs", "activity_rank")
    return ranked.select("repo_name", "prs", "merged_prs", "plain_issues", F.col("activity_rank").cast("int"))


def missing_from_recent_exports(metrics: DataFrame, raw_prs: DataFrame, days: int = 7) -> DataFrame:
    """Open PRs of the metrics table that no export mentioned in the last ``days`` export days."""
    seen = raw_prs.where(F.col("id").isNotNull()).groupBy("id").agg(F.max("export_day").alias("last_seen_day"))
    last_day = raw_prs.agg(F.max("export_day").alias("last_day"))
    open_prs = metrics.where(F.lower(F.col("pull_request_state")) == "open")
    joined = open_prs.join(seen, open_prs.pull_requests_id == seen.id, "left").crossJoin(F.broadcast(last_day))
    recent = F.col("last_seen_day") > F.date_sub(F.col("last_day"), days)
    return joined.where(~F.coalesce(recent, F.lit(False))).select(
        "pull_requests_id", "repo_name", "pull_request_number", "last_seen_day"
    )


# ---------------------------------------------------------------------------
# Over the current silver pull requests and issues.


def extract_linked_issues(current_prs: DataFrame) -> DataFrame:
    """Closing reference of each current PR, with and without the word-boundary rule."""
    return current_prs.select(
        "id",
        "repo_name",
        "number",
        F.col("linked_issue_number_in_comments").alias("linked_issue_number"),
        linked_issue_number("body", strict=True).alias("linked_issue_number_strict"),
    )


def link_prs_to_closing_issues(current_prs: DataFrame, current_iss: DataFrame) -> DataFrame:
    """Join each current PR with a closing reference to the issue it names, in its repository."""
    prs = current_prs.where(F.col("linked_issue_number_in_comments").isNotNull()).alias("pr")
    iss = current_iss.alias("iss")
    joined = prs.join(
        iss,
        (F.col("pr.repo_name") == F.col("iss.repo_name"))
        & (F.col("pr.linked_issue_number_in_comments") == F.col("iss.number").cast("bigint")),
        "left",
    )
    return joined.select(
        F.col("pr.id").alias("pull_requests_id"),
        F.col("pr.repo_name").alias("repo_name"),
        F.col("pr.number").alias("pull_request_number"),
        F.col("pr.linked_issue_number_in_comments").alias("linked_issue_number"),
        F.col("iss.id").alias("issue_id"),
        F.col("iss.state").alias("issue_state"),
        F.col("iss.created_at").alias("issue_created_at"),
        F.col("pr.merged_at").alias("pull_request_merged_at"),
        F.round(seconds_between(F.col("iss.created_at"), F.col("pr.merged_at")) / F.lit(60.0), 2).alias(
            "merge_interval"
        ),
    )


def weekly_pr_throughput(current_prs: DataFrame) -> DataFrame:
    """PRs opened, merged and closed without merge per repository and ISO week (Monday start)."""
    events = current_prs.select(
        "repo_name",
        F.explode(
            F.array(
                F.struct(F.lit("opened").alias("kind"), F.col("created_at").alias("at")),
                F.struct(F.lit("merged").alias("kind"), F.col("merged_at").alias("at")),
                F.struct(
                    F.lit("closed_unmerged").alias("kind"),
                    F.when(F.col("merged_at").isNull(), F.col("closed_at")).alias("at"),
                ),
            )
        ).alias("e"),
    ).where(F.col("e.at").isNotNull())
    week = F.to_date(F.date_trunc("week", F.col("e.at")))
    return events.groupBy("repo_name", week.alias("week_start")).agg(
        F.count_if(F.col("e.kind") == "opened").alias("opened"),
        F.count_if(F.col("e.kind") == "merged").alias("merged"),
        F.count_if(F.col("e.kind") == "closed_unmerged").alias("closed_unmerged"),
    )


def stale_open_prs(current_prs: DataFrame, last_export_day: DataFrame, idle_days: int = 14) -> DataFrame:
    """Open PRs idle for more than ``idle_days`` days at the end of the last export day.

    ``last_export_day`` is a one-row DataFrame with column ``last_day``.
    """
    as_of = (F.unix_date(F.col("last_day")).cast("bigint") + F.lit(1)) * F.lit(86400)
    idle = as_of - F.unix_seconds(F.col("updated_at"))
    rows = current_prs.crossJoin(F.broadcast(last_export_day)).where(
        (F.lower(F.col("state")) == "open") & F.col("updated_at").isNotNull() & (idle > idle_days * 86400)
    )
    return rows.select(
        "id", "repo_name", "number", "title", "updated_at", F.floor(idle / F.lit(86400)).cast("bigint").alias("idle_days")
    )


def milestone_progress(current_prs: DataFrame) -> DataFrame:
    """Per repository milestone: PRs open, merged and closed without merge."""
    rows = current_prs.where(F.col("milestone_number").isNotNull())
    state = F.lower(F.col("state"))
    latest = F.struct(F.coalesce(F.unix_micros("updated_at"), F.lit(-(2**62))), F.col("id"))
    return rows.groupBy("repo_name", "milestone_number").agg(
        F.max_by("milestone_title", latest).alias("milestone_title"),
        F.count(F.lit(1)).alias("prs"),
        F.count_if(state == "open").alias("open_prs"),
        F.count_if(F.col("merged_at").isNotNull()).alias("merged_prs"),
        F.count_if((state == "closed") & F.col("merged_at").isNull()).alias("closed_unmerged_prs"),
    )


def milestone_release_notes(current_prs: DataFrame) -> DataFrame:
    """Per repository milestone, a Markdown list of its merged PRs and the issues they close, by number."""
    merged = current_prs.where(F.col("milestone_number").isNotNull() & F.col("merged_at").isNotNull())
    closes = F.concat(F.lit(", closes #"), linked_issue_number("body", strict=True).cast("string"))
    title = F.regexp_replace("title", r"\r\n|\r|\n", " ")
    line = F.concat(F.lit("- "), title, F.lit(" (#"), F.col("number").cast("string"), F.lit(")"), F.coalesce(closes, F.lit("")))
    lines = F.array_sort(F.collect_list(F.struct("number", "id", line.alias("line"))))
    notes = merged.groupBy("repo_name", "milestone_number").agg(F.count("*").alias("merged_prs"), F.array_join(lines["line"], "\n").alias("notes"))
    titles = milestone_progress(current_prs).select("repo_name", "milestone_number", "milestone_title")
    return titles.join(notes, ["repo_name", "milestone_number"])


def draft_and_mergeable_mix(current_prs: DataFrame) -> DataFrame:
    """Current PRs by draft flag and mergeable state per repository."""
    return current_prs.groupBy("repo_name", "draft", "mergeable_state").agg(
        F.count(F.lit(1)).alias("prs"), F.count_if(F.lower(F.col("state")) == "open").alias("open_prs")
    )


def issue_link_coverage(current_prs: DataFrame) -> DataFrame:
    """Share of merged current PRs per repository that name an issue they close."""
    merged = current_prs.where(F.col("merged_at").isNotNull())
    agg = merged.groupBy("repo_name").agg(
        F.count(F.lit(1)).alias("merged_prs"), F.count("linked_issue_number_in_comments").alias("linked_prs")
    )
    return agg.withColumn("coverage", F.col("linked_prs") / F.col("merged_prs"))


def known_numbers(silver_prs: DataFrame, silver_iss: DataFrame) -> DataFrame:
    """Every (repo_name, number) seen as an issue or a PR on any loaded day."""
    return (
        silver_prs.select("repo_name", F.col("number").cast("bigint").alias("number"))
        .union(silver_iss.select("repo_name", F.col("number").cast("bigint").alias("number")))
        .distinct()
    )


def dangling_issue_references(current_prs: DataFrame, known: DataFrame) -> DataFrame:
    """Current PRs whose closing reference names a number unknown in their repository."""
    refs = current_prs.where(F.col("linked_issue_number_in_comments").isNotNull())
    missing = refs.join(
        known,
        (refs.repo_name == known.repo_name) & (refs.linked_issue_number_in_comments == known.number),
        "left_anti",
    )
    return missing.select(
        "id", "repo_name", "number", F.col("linked_issue_number_in_comments").alias("linked_issue_number")
    )


def issues_without_pr(current_iss: DataFrame, current_prs: DataFrame) -> DataFrame:
    """Plain issues that no current PR of the same repository claims to close."""
    plain = current_iss.where(F.col("pull_request_number").isNull())
    claims = current_prs.where(F.col("linked_issue_number_in_comments").isNotNull()).select(
        F.col("repo_name").alias("c_repo"), F.col("linked_issue_number_in_comments").alias("c_number")
    )
    unclaimed = plain.join(
        claims,
        (plain.repo_name == claims.c_repo) & (plain.number.cast("bigint") == claims.c_number),
        "left_anti",
    )
    return unclaimed.select("repo_name", "number", "id", "state", "created_at")


def _closed_plain_issues(current_iss: DataFrame) -> DataFrame:
    return current_iss.where(
        F.col("pull_request_number").isNull() & (F.lower(F.col("state")) == "closed")
    )


def issue_close_reasons(current_iss: DataFrame) -> DataFrame:
    """Closed plain issues per (repository, state_reason), with shares of the repository."""
    counts = _closed_plain_issues(current_iss).groupBy("repo_name", "state_reason").agg(
        F.count(F.lit(1)).alias("issues")
    )
    return share_of_group(counts, ["repo_name"], "issues", "share_percentage")


def issue_time_to_close(current_iss: DataFrame) -> DataFrame:
    """Mean and exact median hours from creation to close of plain issues per repository."""
    rows = _closed_plain_issues(current_iss).where(
        F.col("created_at").isNotNull() & F.col("closed_at").isNotNull()
    )
    rows = written(rows.select("repo_name", "created_at", "closed_at"), "close-times")
    hours = hours_between("created_at", "closed_at")
    grouped = rows.groupBy("repo_name").agg(
        F.count(F.lit(1)).alias("closed_issues"), F.avg(hours).alias("mean_close_hours")
    )
    return with_quantiles(grouped, rows, ["repo_name"], hours, [0.5], ["median_close_hours"])


# ---------------------------------------------------------------------------
# Over the current raw pull-request rows (labels array and author kept).


def label_distribution_current(current_raw: DataFrame) -> DataFrame:
    """Label distribution per repository, each PR counted once by its current labels."""
    labels = current_raw.select(
        "repo_name", F.col("number").alias("pull_request_number"), F.explode("labels").alias("l")
    ).select("repo_name", F.col("l.name").alias("label_name"), "pull_request_number")
    return label_distribution(labels).select("repo_name", "label_name", "count", "distribution_percentage")


def _distinct_labels(current_raw: DataFrame) -> DataFrame:
    """Current PRs with the set of distinct non-NULL label names, one row per (PR, name)."""
    names = F.array_distinct(F.filter(F.col("labels.name"), lambda x: x.isNotNull()))
    return current_raw.select("*", F.explode(names).alias("label_name"))


def label_usage_by_month(current_raw: DataFrame) -> DataFrame:
    """Current PRs per repository, label and UTC creation month."""
    rows = _distinct_labels(current_raw).where(F.col("created_at").isNotNull())
    return rows.groupBy("repo_name", "label_name", _month("created_at").alias("month")).agg(
        F.count_distinct("id").alias("prs")
    )


def _mean_open_hours(created: str, closed: str):
    secs = seconds_between(created, closed)
    return round_ratio(F.sum(secs), F.count(secs) * F.lit(3600), 2)


def bot_vs_human_lead_time(current_raw: DataFrame) -> DataFrame:
    """Current PRs, closed PRs and mean hours open per author type."""
    closed = F.col("created_at").isNotNull() & F.col("closed_at").isNotNull()
    return current_raw.groupBy(F.col("user.type").alias("author_type")).agg(
        F.count(F.lit(1)).alias("prs"),
        F.count_if(closed).alias("closed_prs"),
        _mean_open_hours("created_at", "closed_at").alias("mean_open_hours"),
    )


def label_cooccurrence(current_raw: DataFrame) -> DataFrame:
    """PRs carrying each unordered pair of distinct label names, across repositories.

    Pairs are formed inside each PR's own label set (a handful of labels,
    capped by the hosting service), never across PRs.
    """
    names = F.array_sort(F.array_distinct(F.filter(F.col("labels.name"), lambda x: x.isNotNull())))
    pairs = F.flatten(
        F.transform(
            names,
            lambda a, i: F.transform(
                F.slice(names, i + 2, F.greatest(F.size(names) - i - 1, F.lit(0))),
                lambda b: F.struct(a.alias("label_a"), b.alias("label_b")),
            ),
        )
    )
    exploded = current_raw.select(F.explode(pairs).alias("p")).select("p.label_a", "p.label_b")
    return exploded.groupBy("label_a", "label_b").agg(F.count(F.lit(1)).alias("prs"))


def label_lead_time(current_raw: DataFrame) -> DataFrame:
    """Per (repository, label): current PRs, closed PRs and mean hours open."""
    rows = _distinct_labels(current_raw)
    closed = F.col("created_at").isNotNull() & F.col("closed_at").isNotNull()
    return rows.groupBy("repo_name", "label_name").agg(
        F.count(F.lit(1)).alias("prs"),
        F.count_if(closed).alias("closed_prs"),
        _mean_open_hours("created_at", "closed_at").alias("mean_open_hours"),
    )


def _top_k(counts: DataFrame, item: str, k: int) -> DataFrame:
    w = Window.partitionBy("repo_name").orderBy(F.col("prs").desc(), F.col(item).asc())
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("repo_name", F.col("rank").cast("int"), item, "prs")


def top_labels_per_repo(current_raw: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` labels carried by the most current PRs in each repository."""
    counts = _distinct_labels(current_raw).groupBy("repo_name", "label_name").agg(
        F.count(F.lit(1)).alias("prs")
    )
    return _top_k(counts, "label_name", k)


def top_authors_by_repo(current_raw: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most prolific PR authors of each repository.

    The rank keeps a partial per-task top-k before the shuffle, so a
    repository with many authors forwards only ``k`` rows per task.
    """
    counts = (
        current_raw.where(F.col("user.login").isNotNull())
        .groupBy("repo_name", F.col("user.login").alias("author"))
        .agg(F.count(F.lit(1)).alias("prs"))
    )
    return _top_k(counts, "author", k)


def author_merge_rates(current_raw: DataFrame) -> DataFrame:
    """Per author across repositories: current PRs, merged PRs, merge rate, repositories."""
    rows = current_raw.where(F.col("user.login").isNotNull())
    agg = rows.groupBy(F.col("user.login").alias("author")).agg(
        F.count(F.lit(1)).alias("prs"),
        F.count("merged_at").alias("merged_prs"),
        F.count_distinct("repo_name").alias("repositories"),
    )
    return agg.select("author", "prs", "merged_prs", (F.col("merged_prs") / F.col("prs")).alias("merge_rate"), "repositories")


# ---------------------------------------------------------------------------
# Approximate counts over raw rows.


def approx_distinct_authors(raw_prs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Raw records and estimated distinct author logins per repository (HyperLogLog++)."""
    rows = raw_prs.select(repo_from_resource_url("url").alias("repo_name"), F.col("user.login").alias("login"))
    rows = rows.where(F.col("repo_name").isNotNull() & F.col("login").isNotNull())
    return rows.groupBy("repo_name").agg(
        F.count(F.lit(1)).alias("records"), F.approx_count_distinct("login", rsd).alias("authors_estimate")
    )


def approx_distinct_prs_per_label(silver_labels: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct PR numbers per (label_id, label_name) (HyperLogLog++)."""
    return silver_labels.groupBy("label_id", "label_name").agg(
        F.approx_count_distinct("pull_request_number", rsd).alias("nb_pull_requests_estimate")
    )


def ingestion_latency(raw_prs: DataFrame) -> DataFrame:
    """Versions per (repository, first export day, days between update and first export)."""
    rows = raw_prs.select(
        "id",
        "export_day",
        repo_from_resource_url("url").alias("repo_name"),
        parse_instant("updated_at").alias("updated_at"),
    ).where(F.col("repo_name").isNotNull() & F.col("updated_at").isNotNull() & F.col("id").isNotNull())
    versions = rows.groupBy("id", "updated_at").agg(
        F.min("export_day").alias("export_day"), F.min_by("repo_name", "export_day").alias("repo_name")
    )
    lagged = versions.withColumn("lag_days", F.datediff("export_day", F.to_date("updated_at")).cast("int"))
    return lagged.groupBy("repo_name", "export_day", "lag_days").agg(F.count(F.lit(1)).alias("versions"))



# ---------------------------------------------------------------------------
# Reference graph.

# '#<digits>' not directly preceded by a letter, digit, underscore or slash.
ISSUE_REFERENCE = r"(?<![\p{L}\p{Nd}_/])#([0-9]+)"


def reference_edges(current_prs: DataFrame, known: DataFrame) -> DataFrame:
    """Links from each current PR to every known number its body references in its repository."""
    refs = current_prs.select(
        "repo_name",
        F.col("number").cast("bigint").alias("src"),
        F.explode(F.regexp_extract_all(F.col("body"), F.lit(ISSUE_REFERENCE), 1)).alias("ref"),
    ).select("repo_name", "src", F.col("ref").try_cast("bigint").alias("dst"))
    targets = known.select("repo_name", F.col("number").alias("dst"))
    return refs.where(F.col("dst").isNotNull()).join(targets.hint("merge"), ["repo_name", "dst"]).select("repo_name", "src", "dst")


def reference_components(current_prs: DataFrame, known: DataFrame) -> DataFrame:
    """Issues and PRs grouped into connected clusters through '#number' references.

    One row per node of a cluster of two or more nodes, with the cluster's
    least number and its size.
    """
    comps = connected_components(known, reference_edges(current_prs, known), "repo_name", "number")
    sizes = comps.groupBy("repo_name", "component").agg(F.count(F.lit(1)).alias("component_size"))
    joined = comps.join(sizes.hint("merge"), ["repo_name", "component"]).where(F.col("component_size") >= 2)
    return joined.select(
        "repo_name",
        "number",
        F.col("component").alias("component_min_number"),
        F.col("component_size").cast("bigint"),
    )
