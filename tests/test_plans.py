"""Physical plans: no Python evaluation in the table jobs, pruning and pushdown reach the scan."""

from __future__ import annotations

from builders import issue, issues_df, pr, prs_df

from issuelake import jobs
from issuelake.plans import batch


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_table_jobs_stay_in_the_jvm(spark, sf001):
    for name in ["build_pr_metrics", "report_milestone_lines", "report_label_distribution", "label_cooccurrence"]:
        df = jobs.pr_metrics(spark, sf001) if name == "build_pr_metrics" else getattr(jobs, name)(spark, sf001)
        plan = _plan(df)
        assert "PythonEval" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_top_one_per_key_limits_before_the_shuffle(spark, sf001):
    plan = _plan(jobs.pr_metrics(spark, sf001))
    assert "WindowGroupLimit" in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    df = jobs.report_label_distribution(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<export_day:date,id:bigint,number:bigint,url:string,labels" in plan
    assert "body" not in plan.split("ReadSchema")[1][:300]


def test_day_reads_prune_partitions(spark, warehouse):
    prs = prs_df(spark, [pr("2024-03-01", 1), pr("2024-03-02", 1), pr("2024-03-03", 1)])
    wh = batch.Warehouse(warehouse)
    batch.load_days(spark, wh, ["2024-03-01", "2024-03-02", "2024-03-03"], raw_prs=prs, tables=["pull_requests"])
    df = batch.read_silver(spark, wh, "pull_requests", ["2024-03-02"])
    plan = _plan(df)
    filters = plan.split("PartitionFilters: [", 1)[1].split("]", 1)[0]
    assert "integrated_at" in filters and "2024-03-02" in filters
    assert {str(r.integrated_at) for r in df.collect()} == {"2024-03-02"}


def test_metrics_reports_never_read_bodies_or_labels(spark, sf001):
    plan = _plan(jobs.report_open_hours(spark, sf001))
    scans = [line for line in plan.split("\n") if "FileScan" in line]
    assert len(scans) == 2
    for line in scans:
        columns = line.split("FileScan parquet [", 1)[1].split("]", 1)[0]
        assert "body" not in columns and "labels" not in columns


def test_bucketed_tables_join_without_a_shuffle(spark, warehouse):
    days = ["2024-03-01", "2024-03-02"]
    prs = prs_df(spark, [pr(days[0], 1), pr(days[0], 2), pr(days[1], 1, title="Renamed", updated_at=f"{days[1]}T00:00:00Z")])
    issues = issues_df(spark, [issue(days[0], 1, pr_number=1), issue(days[1], 9)])
    batch.load_days(spark, batch.Warehouse(warehouse), days, raw_prs=prs, raw_issues=issues)
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for _ in range(2):  # Storing again replaces the tables.
            found = jobs.metrics_from_bucketed_tables(spark, "", warehouse)
            plan = _plan(found)
            assert "SortMergeJoin" in plan and "Exchange" not in plan
            rows = {(r.pull_request_number, r.pull_request_title == "Renamed", r.issue_id is not None) for r in found.collect()}
            assert rows == {(1, True, True), (2, False, False)} and found.count() == 2
            per_key = spark.table("pull_requests_by_number").groupBy("repo_name", "pull_request_number").count()
            assert "Exchange" not in _plan(per_key)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
