"""Runnable jobs: each takes a session and the folder holding the export tables.

A job reads the bronze tables it needs, builds the silver and gold plans it
depends on, and returns the result as a lazy DataFrame. Jobs that must store
tables (daily loads, merges, publishing) write under a fresh folder inside the
cluster's shared checkpoint folder unless the caller passes ``warehouse``.
Reports and views given a ``warehouse`` read its stored tables instead of the exports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from issuelake import schemas
from issuelake.plans import analysis, batch, duplicates, gold, history, models, people, quality, reports, silver
from issuelake.session import ensure_utc, new_run_dir, shared_dir, written
from issuelake.sources import archives, landing, tables
from issuelake.sources.storage import StagedWrite, store_bucketed


def _silver_prs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver.silver_pull_requests(tables.pr_exports(spark, tables_dir))


def _silver_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver.silver_issues(tables.issue_exports(spark, tables_dir))


def _silver_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver.silver_pr_labels(tables.pr_exports(spark, tables_dir))


def _metrics(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    if warehouse:
        return batch.read_gold(spark, batch.Warehouse(warehouse), "pull_requests_metrics")
    return gold.pr_metrics(_silver_prs(spark, tables_dir), _silver_issues(spark, tables_dir))


def _last_export_day(spark: SparkSession, tables_dir: str, table: str = tables.PR_EXPORTS):
    return tables.read_table(spark, tables_dir, table).agg(F.max("export_day")).first()[0]


def pr_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pull-request metrics over every export day, computed without storing."""
    ensure_utc(spark)
    return _metrics(spark, tables_dir)


def report_open_hours(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Mean hours pull requests stay open, over every export day."""
    ensure_utc(spark)
    return reports.report_open_hours(_metrics(spark, tables_dir, warehouse))


def report_issue_to_merge_hours(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Mean hours from issue creation to merge, over every export day."""
    ensure_utc(spark)
    return reports.report_issue_to_merge_hours(_metrics(spark, tables_dir, warehouse))


def report_label_distribution(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Label assignments and shares per repository, over every export day."""
    ensure_utc(spark)
    if warehouse:
        stored = batch.read_silver(spark, batch.Warehouse(warehouse), batch.PULL_REQUESTS_LABELS)
        return reports.report_label_distribution(stored)
    return reports.report_label_distribution(_silver_labels(spark, tables_dir))


def report_milestone_lines(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Mean and median lines changed per milestone, over every export day."""
    ensure_utc(spark)
    return reports.report_milestone_lines(_metrics(spark, tables_dir, warehouse))


# ---------------------------------------------------------------------------
# Shared inputs.


def _current_prs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver.current_pull_requests(_silver_prs(spark, tables_dir))


def _current_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver.current_issues(_silver_issues(spark, tables_dir))


def _current_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver.current_raw_pull_requests(tables.pr_exports(spark, tables_dir))


def _raw(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return tables.pr_exports(spark, tables_dir), tables.issue_exports(spark, tables_dir)


# ---------------------------------------------------------------------------
# Data-quality reports.


def validate_required_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw records per entity and day missing a field the silver tables require."""
    ensure_utc(spark)
    return quality.validate_required_fields(*_raw(spark, tables_dir))


def find_duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Natural keys that arrive more than once in one export day."""
    ensure_utc(spark)
    return quality.find_duplicate_keys(*_raw(spark, tables_dir))


def check_export_day_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw records with times impossible for their export day."""
    ensure_utc(spark)
    return quality.check_export_day_bounds(*_raw(spark, tables_dir))


def state_consistency_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver PR versions whose state and close/merge fields contradict each other."""
    ensure_utc(spark)
    return quality.state_consistency_violations(_silver_prs(spark, tables_dir))


def negative_merge_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PRs merged before the creation of their issue record."""
    ensure_utc(spark)
    return quality.negative_merge_intervals(_metrics(spark, tables_dir))


def exact_duplicate_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact copies per entity and export day."""
    ensure_utc(spark)
    return quality.exact_duplicate_records(*_raw(spark, tables_dir))


def late_stale_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late and stale raw records per entity and export day."""
    ensure_utc(spark)
    return quality.late_stale_records(*_raw(spark, tables_dir))


def label_name_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label ids seen under more than one name."""
    ensure_utc(spark)
    return quality.label_name_conflicts(*_raw(spark, tables_dir))


def reconcile_prs_with_issue_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields on which a pull request and its issue record disagree."""
    ensure_utc(spark)
    prs = silver.newest_pull_requests_by_number(_silver_prs(spark, tables_dir))
    return quality.reconcile_prs_with_issue_records(prs, _current_issues(spark, tables_dir))


# ---------------------------------------------------------------------------
# Analyses over the metrics table.


def milestone_lines_by_repo(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and median lines changed per repository milestone."""
    ensure_utc(spark)
    return analysis.milestone_lines_by_repo(_metrics(spark, tables_dir))


def lead_time_by_repo(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closed PRs and mean and median hours open per repository."""
    ensure_utc(spark)
    return analysis.lead_time_by_repo(_metrics(spark, tables_dir))


def lead_time_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact hour percentiles of time open per repository."""
    ensure_utc(spark)
    return analysis.lead_time_percentiles(_metrics(spark, tables_dir))


def approx_lead_time_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate hour percentiles of time open per repository."""
    ensure_utc(spark)
    return analysis.approx_lead_time_quantiles(_metrics(spark, tables_dir))


def merge_rate_by_repo_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of PRs merged per repository and creation month."""
    ensure_utc(spark)
    return analysis.merge_rate_by_repo_month(_metrics(spark, tables_dir))


def pr_size_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PR size distribution per repository."""
    ensure_utc(spark)
    return analysis.pr_size_buckets(_metrics(spark, tables_dir))


def pr_size_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PRs of extreme size for their repository (robust z-score)."""
    ensure_utc(spark)
    return analysis.pr_size_outliers(_metrics(spark, tables_dir))


def prs_without_issue_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PRs without an issue record in any snapshot."""
    ensure_utc(spark)
    return analysis.prs_without_issue_record(_metrics(spark, tables_dir))


def repo_month_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PRs created and merged per repository and month with subtotals."""
    ensure_utc(spark)
    return analysis.repo_month_rollup(_metrics(spark, tables_dir))


def repo_activity_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repositories ranked by PR volume."""
    ensure_utc(spark)
    return analysis.repo_activity_ranking(_metrics(spark, tables_dir), _current_issues(spark, tables_dir))


def missing_from_recent_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open PRs not mentioned by any of the last seven export days."""
    ensure_utc(spark)
    return analysis.missing_from_recent_exports(_metrics(spark, tables_dir), tables.pr_exports(spark, tables_dir))


# ---------------------------------------------------------------------------
# Analyses over current versions.


def extract_linked_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closing references of current PRs, loose and strict."""
    ensure_utc(spark)
    return analysis.extract_linked_issues(_current_prs(spark, tables_dir))


def link_prs_to_closing_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current PRs joined to the issue their body closes."""
    ensure_utc(spark)
    return analysis.link_prs_to_closing_issues(_current_prs(spark, tables_dir), _current_issues(spark, tables_dir))


def weekly_pr_throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PRs opened, merged and closed unmerged per repository and week."""
    ensure_utc(spark)
    return analysis.weekly_pr_throughput(_current_prs(spark, tables_dir))


def stale_open_prs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open PRs idle for more than 14 days at the end of the last export day."""
    ensure_utc(spark)
    last = tables.pr_exports(spark, tables_dir).agg(F.max("export_day").alias("last_day"))
    return analysis.stale_open_prs(_current_prs(spark, tables_dir), last)


def milestone_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open, merged and closed-unmerged PRs per repository milestone."""
    ensure_utc(spark)
    return analysis.milestone_progress(_current_prs(spark, tables_dir))


def draft_and_mergeable_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current PRs by draft flag and mergeable state per repository."""
    ensure_utc(spark)
    return analysis.draft_and_mergeable_mix(_current_prs(spark, tables_dir))


def issue_link_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of merged PRs per repository that name the issue they close."""
    ensure_utc(spark)
    return analysis.issue_link_coverage(_current_prs(spark, tables_dir))


def dangling_issue_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closing references to numbers unknown in the repository."""
    ensure_utc(spark)
    sp, si = _silver_prs(spark, tables_dir), _silver_issues(spark, tables_dir)
    return analysis.dangling_issue_references(silver.current_pull_requests(sp), analysis.known_numbers(sp, si))


def issues_without_pr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plain issues no current PR claims to close."""
    ensure_utc(spark)
    return analysis.issues_without_pr(_current_issues(spark, tables_dir), _current_prs(spark, tables_dir))


def likely_duplicate_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each open issue, the earlier issue of its repository with the most similar title."""
    ensure_utc(spark)
    return duplicates.likely_duplicate_issues(_current_issues(spark, tables_dir))


def issue_close_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Why plain issues were closed, per repository."""
    ensure_utc(spark)
    return analysis.issue_close_reasons(_current_issues(spark, tables_dir))


def issue_time_to_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and median hours to close plain issues per repository."""
    ensure_utc(spark)
    return analysis.issue_time_to_close(_current_issues(spark, tables_dir))


def label_distribution_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label distribution counting each PR once by its current labels."""
    ensure_utc(spark)
    return analysis.label_distribution_current(_current_raw(spark, tables_dir))


def label_usage_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current PRs per repository, label and creation month."""
    ensure_utc(spark)
    return analysis.label_usage_by_month(_current_raw(spark, tables_dir))


def bot_vs_human_lead_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time open of bot and human authored PRs."""
    ensure_utc(spark)
    return analysis.bot_vs_human_lead_time(_current_raw(spark, tables_dir))


def label_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often two labels appear on the same current PR."""
    ensure_utc(spark)
    return analysis.label_cooccurrence(_current_raw(spark, tables_dir))


def label_lead_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean hours open of current PRs per repository label."""
    ensure_utc(spark)
    return analysis.label_lead_time(_current_raw(spark, tables_dir))


def top_labels_per_repo(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three most used labels per repository."""
    ensure_utc(spark)
    return analysis.top_labels_per_repo(_current_raw(spark, tables_dir))


def top_authors_by_repo(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five most prolific PR authors per repository."""
    ensure_utc(spark)
    return analysis.top_authors_by_repo(_current_raw(spark, tables_dir))


def author_merge_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PRs opened and share merged per author."""
    ensure_utc(spark)
    return analysis.author_merge_rates(_current_raw(spark, tables_dir))


def approx_distinct_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct PR authors per repository."""
    ensure_utc(spark)
    return analysis.approx_distinct_authors(tables.pr_exports(spark, tables_dir))


def approx_distinct_prs_per_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct PRs per label."""
    ensure_utc(spark)
    return analysis.approx_distinct_prs_per_label(_silver_labels(spark, tables_dir))


def ingestion_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days between an update and its first export, per repository and day."""
    ensure_utc(spark)
    return analysis.ingestion_latency(tables.pr_exports(spark, tables_dir))


# ---------------------------------------------------------------------------
# Version history.


def reopened_pull_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PRs closed and later reopened."""
    ensure_utc(spark)
    return history.reopened_pull_requests(history.pr_state_history(_silver_prs(spark, tables_dir)))


def daily_change_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PR inserts and updates per export day."""
    ensure_utc(spark)
    return history.daily_change_feed(_silver_prs(spark, tables_dir))


def open_backlog_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open PRs per repository at the end of each export day."""
    ensure_utc(spark)
    raw = tables.pr_exports(spark, tables_dir)
    return history.open_backlog_by_day(silver.silver_pull_requests(raw), raw.select("export_day").distinct())


def label_change_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label added and removed events between PR versions."""
    ensure_utc(spark)
    return history.label_change_events(_silver_prs(spark, tables_dir))


def headline_metrics_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean time open and mean issue-to-merge time as known on each export day."""
    ensure_utc(spark)
    prs, iss = _raw(spark, tables_dir)
    days = prs.select("export_day").union(iss.select("export_day")).where(F.col("export_day").isNotNull())
    return history.headline_metrics_history(silver.silver_pull_requests(prs), silver.silver_issues(iss), days)


def merges_without_approval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merged pull requests that no one but their author had approved by then."""
    ensure_utc(spark)
    reviews = tables.read_table(spark, tables_dir, "pr_reviews")
    return people.merges_without_approval(_current_prs(spark, tables_dir), tables.pr_exports(spark, tables_dir), reviews)


def pr_review_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours from a pull request's creation to its first review, per repository."""
    ensure_utc(spark)
    current = silver.current_pull_requests(_silver_prs(spark, tables_dir))
    reviews = tables.read_table(spark, tables_dir, "pr_reviews")
    return people.pr_review_latency(current, tables.pr_exports(spark, tables_dir), reviews)


def pr_cycle_time_stages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the time until a merge goes: first review, approval, merge; per repository and month."""
    ensure_utc(spark)
    reviews = tables.read_table(spark, tables_dir, "pr_reviews")
    return people.pr_cycle_time_stages(_current_prs(spark, tables_dir), tables.pr_exports(spark, tables_dir), reviews)


def suggest_reviewers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three reviewers for every open pull request, by what they reviewed before."""
    ensure_utc(spark)
    reviews = tables.read_table(spark, tables_dir, "pr_reviews")
    return people.suggest_reviewers(_current_prs(spark, tables_dir), tables.pr_exports(spark, tables_dir), reviews)


def contributor_absence_factor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How few contributors made half of each repository's merged pull requests."""
    ensure_utc(spark)
    return people.contributor_absence_factor(silver.current_authors(tables.pr_exports(spark, tables_dir)))


def milestone_release_notes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Release notes of every milestone as Markdown."""
    ensure_utc(spark)
    return analysis.milestone_release_notes(_current_prs(spark, tables_dir))


def contributor_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each month's new authors who open pull requests again in later months."""
    ensure_utc(spark)
    return people.contributor_retention(tables.pr_exports(spark, tables_dir))


# ---------------------------------------------------------------------------
# Stored warehouse jobs.


def _warehouse(spark: SparkSession, warehouse: str | None, purpose: str) -> batch.Warehouse:
    return batch.Warehouse(warehouse or new_run_dir(spark, purpose))


def _load_one_table(spark, tables_dir, table, load_day, warehouse, purpose) -> DataFrame:
    ensure_utc(spark)
    prs, iss = _raw(spark, tables_dir)
    source = tables.ISSUE_EXPORTS if table == batch.ISSUES else tables.PR_EXPORTS
    day = load_day or _last_export_day(spark, tables_dir, source)
    wh = _warehouse(spark, warehouse, purpose)
    if table == batch.ISSUES:
        batch.load_days(spark, wh, [day], raw_issues=iss, tables=[table])
    else:
        batch.load_days(spark, wh, [day], raw_prs=prs, tables=[table])
    return batch.read_silver(spark, wh, table, [day])


def load_pull_requests_day(spark: SparkSession, tables_dir: str, load_day=None, warehouse: str | None = None) -> DataFrame:
    """Load one export day (the last by default) of PRs into its silver partition; return it."""
    return _load_one_table(spark, tables_dir, batch.PULL_REQUESTS, load_day, warehouse, "load-prs")


def load_issues_day(spark: SparkSession, tables_dir: str, load_day=None, warehouse: str | None = None) -> DataFrame:
    """Load one export day (the last by default) of issues into its silver partition; return it."""
    return _load_one_table(spark, tables_dir, batch.ISSUES, load_day, warehouse, "load-issues")


def load_pr_labels_day(spark: SparkSession, tables_dir: str, load_day=None, warehouse: str | None = None) -> DataFrame:
    """Load one export day (the last by default) of label assignments; return the partition."""
    return _load_one_table(spark, tables_dir, batch.PULL_REQUESTS_LABELS, load_day, warehouse, "load-labels")


def build_label_metrics(spark: SparkSession, tables_dir: str, run_day=None, warehouse: str | None = None) -> DataFrame:
    """Replace the label metrics table from the label rows of every export day; return it."""
    ensure_utc(spark)
    wh = _warehouse(spark, warehouse, "label-metrics")
    day = run_day or _last_export_day(spark, tables_dir)
    return batch.replace_gold(spark, wh, "labels_metrics", gold.label_metrics(_silver_labels(spark, tables_dir), day))


def build_pr_metrics(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Replace the pull-request metrics table from every export day; return it."""
    ensure_utc(spark)
    return batch.replace_gold(spark, _warehouse(spark, warehouse, "pr-metrics"), "pull_requests_metrics", _metrics(spark, tables_dir))


def metrics_from_bucketed_tables(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Store current PRs and their issue records as tables bucketed by repository and number; return the metrics joined from them.

    The tables are ``pull_requests_by_number`` and ``issue_records_by_number``
    in the session's current database. Joins between them on these two columns
    don't shuffle. Given a ``warehouse``, they are built from its stored days.
    """
    ensure_utc(spark)
    wh = _warehouse(spark, warehouse, "by-number")
    if warehouse:
        prs, issues = (batch.read_silver(spark, wh, table) for table in (batch.PULL_REQUESTS, batch.ISSUES))
    else:
        prs, issues = _silver_prs(spark, tables_dir), _silver_issues(spark, tables_dir)
    return gold.joined_metrics(
        store_bucketed(gold.numbered(silver.current_pull_requests(prs)), "pull_requests_by_number", wh.root, gold.RECORD_KEY),
        store_bucketed(gold.issue_records_of_prs(issues), "issue_records_by_number", wh.root, gold.RECORD_KEY),
    )


def metrics_change_feed(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Store and return the metrics rows that each export day added or changed; the stored metrics follow."""
    ensure_utc(spark)
    feed = history.metrics_change_feed(_silver_prs(spark, tables_dir), _silver_issues(spark, tables_dir))
    days = batch.export_days(*_raw(spark, tables_dir))
    stored = batch.store_change_feed(spark, _warehouse(spark, warehouse, "metrics-changes"), feed, days)
    return stored.select("export_day", "change_type", *schemas.PR_METRICS.fieldNames())


def run_daily_batch(spark: SparkSession, tables_dir: str, load_day=None, warehouse: str | None = None) -> DataFrame:
    """Run the daily batch for ``load_day`` (the last export day by default).

    On a new warehouse the earlier days are first loaded by the backfill, as
    their own daily batches would have done, so the returned metrics cover
    every day up to ``load_day``.
    """
    ensure_utc(spark)
    prs, iss = _raw(spark, tables_dir)
    wh = _warehouse(spark, warehouse, "daily")
    day = str(load_day or _last_export_day(spark, tables_dir))
    earlier = [d for d in batch.export_days(prs, iss) if d < day]
    if batch.load_missing_days(spark, wh, prs, iss, earlier):
        batch.rebuild_gold(spark, wh, earlier[-1])
    return batch.run_daily_batch(spark, wh, prs, iss, day)


def backfill_all_days(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Load every export day, resuming after a stop, rebuild gold; return rows per day and table."""
    ensure_utc(spark)
    prs, iss = _raw(spark, tables_dir)
    return batch.backfill_all_days(spark, _warehouse(spark, warehouse, "backfill"), prs, iss)


def _replace_table(spark: SparkSession, wh: batch.Warehouse, name: str, rows: DataFrame) -> DataFrame:
    """Replace a stored table with ``rows``, which may be computed from its old content; return it."""
    writer = StagedWrite(spark, f"{wh.staging}/{name}")
    try:
        writer.publish_table(writer.stage(rows, rows.schema), wh.gold(name))
    finally:
        writer.cleanup()
    return spark.read.schema(rows.schema).parquet(wh.gold(name))


def audit_daily_loads(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Store and return the audit of the daily loads: rows read, rejected, replaced and stored per day."""
    ensure_utc(spark)
    audit = quality.audit_daily_loads(*_raw(spark, tables_dir))
    return _replace_table(spark, _warehouse(spark, warehouse, "audit"), "daily_load_audit", audit)


def reports_from_stored_tables(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Load the days that the warehouse lacks, then store and return its four reports as one table."""
    ensure_utc(spark)
    wh = _warehouse(spark, warehouse, "reports")
    batch.backfill_all_days(spark, wh, *_raw(spark, tables_dir))
    four = (report_open_hours, report_issue_to_merge_hours, report_label_distribution, report_milestone_lines)
    table = reports.all_reports(*[report(spark, tables_dir, wh.root) for report in four])
    return _replace_table(spark, wh, "reports", table)


def snapshots_in_range(
    spark: SparkSession, tables_dir: str, from_day=None, to_day=None, warehouse: str | None = None
) -> DataFrame:
    """Silver PR snapshots of the load days in [from_day, to_day] (all days by default).

    Days of the range that the warehouse lacks are loaded first; others aren't touched.
    """
    ensure_utc(spark)
    prs = tables.pr_exports(spark, tables_dir)
    wh = _warehouse(spark, warehouse, "snapshots")
    exported = sorted(str(r[0]) for r in prs.select("export_day").distinct().collect() if r[0] is not None)
    days = [d for d in exported if str(from_day or d) <= d <= str(to_day or d)]
    stored = batch.completed_days(spark, wh, batch.LOADED) | batch.completed_days(spark, wh, batch.PULL_REQUESTS)
    missing = [d for d in days if d not in stored]
    if missing:
        batch.load_days(spark, wh, missing, raw_prs=prs, tables=[batch.PULL_REQUESTS])
        batch.record_days(spark, wh, batch.PULL_REQUESTS, missing)
    return batch.read_silver(spark, wh, batch.PULL_REQUESTS, days)


def _merge_all(spark, tables_dir, table, warehouse, purpose) -> DataFrame:
    ensure_utc(spark)
    prs, iss = _raw(spark, tables_dir)
    wh = _warehouse(spark, warehouse, purpose)
    days = batch.export_days(prs, iss)
    if table == batch.ISSUES:
        batch.load_days(spark, wh, days, raw_issues=iss, tables=[table])
    else:
        batch.load_days(spark, wh, days, raw_prs=prs, tables=[table])
    return batch.merge_days_into_current(spark, wh, table)


def merge_current_pull_requests(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Upsert every loaded PR day into the current-state table; return it."""
    return _merge_all(spark, tables_dir, batch.PULL_REQUESTS, warehouse, "current-prs")


def merge_current_issues(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Upsert every loaded issue day into the current-state table; return it."""
    return _merge_all(spark, tables_dir, batch.ISSUES, warehouse, "current-issues")


def incremental_label_metrics(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Fold every export day's label rows into the label metrics; return the table."""
    ensure_utc(spark)
    prs = tables.pr_exports(spark, tables_dir)
    wh = _warehouse(spark, warehouse, "label-increments")
    days = [str(r[0]) for r in prs.select("export_day").distinct().collect() if r[0] is not None]
    return batch.add_label_day(spark, wh, silver.silver_pr_labels(prs), days, max(days))


def quarantine_bad_records(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Write the quarantine of rejected raw records by export day; return its rows."""
    ensure_utc(spark)
    prs, iss = _raw(spark, tables_dir)
    wh = _warehouse(spark, warehouse, "quarantine")
    days = batch.export_days(prs, iss)
    writer = StagedWrite(spark, f"{wh.staging}/quarantine")
    try:
        for entity, raw in ((batch.PULL_REQUESTS, prs), (batch.ISSUES, iss)):
            staged = writer.stage(batch.quarantined_records(raw, entity), batch.QUARANTINE, "export_day", rebalance=True)
            writer.publish_days(staged, wh.quarantine(entity), "export_day", days)
    finally:
        writer.cleanup()
    return batch.read_quarantine(spark, wh).select(
        "entity", "export_day", "export_file", "id", "number", "raw_created_at", "reason"
    )


def lost_field_values(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Store by export day, and return, the raw values that the silver loads turn into NULL."""
    ensure_utc(spark)
    raw = _raw(spark, tables_dir)
    lost = quality.lost_field_values(*raw)
    root = batch.store_days(spark, _warehouse(spark, warehouse, "lost-values"), "lost_values", lost, batch.export_days(*raw))
    return root.select(lost.columns)


def pr_state_history(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Store the PR state history table rebuilt from every day; return it."""
    ensure_utc(spark)
    wh = _warehouse(spark, warehouse, "history")
    return _replace_table(spark, wh, "pr_state_history", history.pr_state_history(_silver_prs(spark, tables_dir)))


def reference_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters of issues and PRs connected by '#number' references."""
    ensure_utc(spark)
    shared_dir(spark)
    sp, si = _silver_prs(spark, tables_dir), _silver_issues(spark, tables_dir)
    return analysis.reference_components(silver.current_pull_requests(sp), analysis.known_numbers(sp, si))


# ---------------------------------------------------------------------------
# Landed files and archives.


def parse_pull_request_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed raw PR records from the landed export files."""
    ensure_utc(spark)
    return landing.parse_pull_request_files(tables.export_files(spark, tables_dir))


def parse_issue_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed raw issue records from the landed export files."""
    ensure_utc(spark)
    return landing.parse_issue_files(tables.export_files(spark, tables_dir))


def corrupt_export_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed files and JSON Lines lines that do not parse."""
    ensure_utc(spark)
    return landing.corrupt_export_files(tables.export_files(spark, tables_dir))


def schema_drift_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed records whose top-level fields depart from the declared schema."""
    ensure_utc(spark)
    return landing.schema_drift_by_day(tables.export_files(spark, tables_dir))


def land_zip_exports(spark: SparkSession, tables_dir: str, landing_root: str | None = None) -> DataFrame:
    """Unpack every zipped export into landing folders; return one row per unpacked member."""
    ensure_utc(spark)
    root = landing_root or new_run_dir(spark, "landing")
    members, _rejected = archives.land_zip_exports(spark, tables.export_archives(spark, tables_dir), root)
    return members


#: What the records of each entity load into: the argument of ``batch.load_days``, and its tables.
_LOADS = {
    batch.PULL_REQUESTS: ("raw_prs", [batch.PULL_REQUESTS, batch.PULL_REQUESTS_LABELS]),
    batch.ISSUES: ("raw_issues", [batch.ISSUES]),
}


def _load_records(spark: SparkSession, wh: batch.Warehouse, records: DataFrame) -> dict[str, list[str]]:
    """Load landed records of both entities, each day that has any; return the days per entity."""
    found = {}
    for entity, (argument, targets) in _LOADS.items():
        raw = written(landing.raw_exports(records, entity).where(F.col("export_day").isNotNull()), f"landed-{entity}")
        found[entity] = sorted(str(r[0]) for r in raw.select("export_day").distinct().collect())
        if found[entity]:
            batch.load_days(spark, wh, found[entity], tables=targets, **{argument: raw})
    return found


def load_landed_days(spark: SparkSession, landing_root: str, warehouse: str) -> DataFrame:
    """Load every day found in a landing folder into the silver tables; return rows per day and table.

    ``landing_root`` is a folder that :func:`land_zip_exports` filled. A day
    that landed for one entity only leaves the other entity's tables as they are.
    """
    ensure_utc(spark)
    wh = batch.Warehouse(warehouse)
    _load_records(spark, wh, landing.read_landing_folder(spark, landing_root))
    return batch.silver_row_counts(spark, wh)


def load_export_folders(
    spark: SparkSession, export_root: str, from_day=None, to_day=None, warehouse: str | None = None
) -> DataFrame:
    """Load the exported files under ``<export_root>/<entity>/<day>`` into the silver tables; return the loaded rows.

    ``export_root`` may hold wildcards. Only the folders of days in [from_day,
    to_day] (all by default) are read, and each day that has records replaces
    that day in the silver tables of its entity. Files and lines that can't be
    read stop nothing; they are listed by day, see ``batch.read_unreadable``.
    """
    ensure_utc(spark)
    wh = _warehouse(spark, warehouse, "export-folders")
    files = written(landing.read_export_folders(spark, export_root, from_day, to_day), "exported-files")
    loaded = _load_records(spark, wh, landing.landed_records(files))
    batch.store_unreadable(spark, wh, files)
    return batch.silver_rows(spark, wh, loaded)


def metrics_from_zip_exports(
    spark: SparkSession, tables_dir: str, landing_root: str | None = None, warehouse: str | None = None
) -> DataFrame:
    """Take every zipped export to the pull-request metrics: land, load each landed day, rebuild gold; return them.

    Archives and members that can't be read are listed under the landing
    folder and stop nothing.
    """
    ensure_utc(spark)
    root = landing_root or new_run_dir(spark, "landing")
    wh = _warehouse(spark, warehouse, "zip-metrics")
    members, _rejected = archives.land_zip_exports(spark, tables.export_archives(spark, tables_dir), root)
    if members.where("records > 0").isEmpty():
        return batch.read_gold(spark, wh, "pull_requests_metrics")
    loaded = load_landed_days(spark, root, wh.root)
    return batch.rebuild_gold(spark, wh, loaded.agg(F.max("integrated_at")).first()[0])


def register_report_views(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Register issues, pull_requests, pull_requests_labels and pull_requests_metrics as views.

    Returns the list of views with their row counts, computed through the
    views with Spark SQL.
    """
    ensure_utc(spark)
    if warehouse:
        wh = batch.Warehouse(warehouse)
        stored = [batch.read_silver(spark, wh, t) for t in (batch.ISSUES, batch.PULL_REQUESTS, batch.PULL_REQUESTS_LABELS)]
        return reports.register_report_views(spark, *stored, _metrics(spark, tables_dir, warehouse))
    sp, si = _silver_prs(spark, tables_dir), _silver_issues(spark, tables_dir)
    return reports.register_report_views(spark, si, sp, _silver_labels(spark, tables_dir), gold.pr_metrics(sp, si))


# ---------------------------------------------------------------------------
# Models.


def merge_outcome_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the merge-outcome classifier on closed PRs; return merge probabilities of open PRs."""
    ensure_utc(spark)
    features = models.pr_features(_current_raw(spark, tables_dir))
    return models.merge_outcome_predictions(features, models.train_merge_outcome(features))


def lead_time_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the hours-to-close regression on closed PRs; return predictions for open PRs."""
    ensure_utc(spark)
    features = models.pr_features(_current_raw(spark, tables_dir))
    return models.lead_time_predictions(features, models.train_lead_time(features))


def label_suggestion_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train label suggestions on labelled PRs and issues; return top-3 labels for unlabelled ones."""
    ensure_utc(spark)
    prs, iss = _raw(spark, tables_dir)
    items = models.labelled_texts(silver.current_raw_pull_requests(prs), silver.current_raw_issues(iss))
    suggester = models.train_label_suggester(items)
    return models.suggest_labels(suggester, items.where(F.size("label_names") == 0))


def label_rejections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label assignments the daily label load sets aside, with the first missing field."""
    ensure_utc(spark)
    return silver.rejected_label_rows(tables.pr_exports(spark, tables_dir))
