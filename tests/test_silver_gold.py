"""Silver loads, gold metrics and reports on rows built here."""

from __future__ import annotations

import datetime as dt

from builders import issue, issues_df, pr, prs_df

from issuelake.plans import gold, quality, silver


def test_latest_version_per_key_and_day(spark):
    rows = [
        pr("2024-03-02", 1, updated_at="2024-03-02T10:00:00Z", title="newer"),
        pr("2024-03-02", 1, updated_at="2024-03-02T09:00:00Z", title="older"),
        pr("2024-03-02", 1, updated_at=None, title="no time"),
        pr("2024-03-02", 2, updated_at=None, title="only"),
        pr("2024-03-03", 1, updated_at="2024-03-01T00:00:00Z", title="next day"),
    ]
    out = silver.silver_pull_requests(prs_df(spark, rows)).collect()
    got = sorted((str(r.integrated_at), r.number, r.title) for r in out)
    assert got == [("2024-03-02", 1, "newer"), ("2024-03-02", 2, "only"), ("2024-03-03", 1, "next day")]


def test_same_winner_in_any_input_order(spark):
    rows = [pr("2024-03-02", 1, id=10 + i, additions=i) for i in range(5)]
    first = silver.silver_pull_requests(prs_df(spark, rows)).collect()
    second = silver.silver_pull_requests(prs_df(spark, list(reversed(rows))).repartition(3)).collect()
    assert first == second
    assert first[0].id == 14


def test_rejected_rows_and_reasons(spark):
    rows = [
        pr("2024-03-02", 1),
        pr("2024-03-02", 6, no_id=True),
        pr("2024-03-02", 2, title=None),
        pr("2024-03-02", 3, created_at="0000-00-00T00:00:00Z"),
        pr("2024-03-02", 4, url="not a url"),
        pr("2024-03-02", 5, state=None),
    ]
    raw = prs_df(spark, rows)
    kept = [r.number for r in silver.silver_pull_requests(raw).collect()]
    assert kept == [1]
    reasons = {r.number: r.reject_reason for r in silver.prepare_pull_requests(raw).collect()}
    assert reasons == {
        1: None,
        2: "missing_title",
        3: "bad_created_at",
        4: "missing_repo_name",
        5: "missing_state",
        6: "missing_id",
    }


def test_labels_and_milestones_as_json(spark):
    rows = [
        pr("2024-03-02", 1, labels=None),
        pr("2024-03-02", 2, labels=[]),
        pr("2024-03-02", 3, labels=[(1, "bug"), (5, " needs-triage ")], milestone=(2, "9.5")),
    ]
    out = {r.number: r for r in silver.silver_pull_requests(prs_df(spark, rows)).collect()}
    assert out[1].labels == "{}"
    assert out[2].labels == "[]"
    assert out[3].labels == '[{"default":true,"id":1,"name":"bug"},{"default":false,"id":5,"name":" needs-triage "}]'
    assert (out[3].milestone_number, out[3].milestone_title) == (2, "9.5")
    labels = silver.silver_pr_labels(prs_df(spark, rows + [rows[2]])).collect()
    assert len(labels) == 4
    assert {r.label_name for r in labels} == {"bug", " needs-triage "}


def test_metrics_join_within_repository(spark):
    prs = prs_df(
        spark,
        [
            pr("2024-03-02", 1, repo="acme/api", id=11, closed_at="2024-03-01T10:01:40Z", state="closed"),
            pr("2024-03-02", 1, repo="acme/web", id=12, merged_at="2024-03-01T09:59:00Z",
               closed_at="2024-03-01T09:59:00Z", state="closed"),
            pr("2024-03-02", 9, repo="acme/api", id=19, body="Fixes #2", additions=None),
        ],
    )
    iss = issues_df(
        spark,
        [
            issue("2024-03-02", 1, repo="acme/api", id=21, pr_number=1),
            issue("2024-03-02", 1, repo="acme/web", id=22, pr_number=1, created_at="2024-03-01T10:00:00Z"),
            issue("2024-03-02", 2, repo="acme/api", id=23),
        ],
    )
    m = {r.pull_requests_id: r for r in gold.pr_metrics(silver.silver_pull_requests(prs), silver.silver_issues(iss)).collect()}
    assert m[11].issue_id == 21 and m[12].issue_id == 22
    assert m[11].pull_request_lead_time_mins == 1.67
    assert m[12].merge_interval == -1.0
    assert m[19].issue_id is None and m[19].total_lines_changed is None


def test_label_metrics_keep_renamed_labels_apart(spark):
    labels = spark.createDataFrame(
        [("1", "bug", 1), ("1", "Bug", 1), ("1", "bug", 1), ("2", "x", 3)],
        "label_id string, label_name string, pull_request_number int",
    )
    rows = sorted(tuple(r) for r in gold.label_metrics(labels, "2024-03-02").collect())
    day = dt.date(2024, 3, 2)
    assert rows == [("1", "Bug", 1, day), ("1", "bug", 1, day), ("2", "x", 1, day)]


def test_lost_values_are_kept_as_they_came(spark):
    prs = prs_df(spark, [pr("2024-03-01", 1, additions=3_000_000_000, created_at="0000-00-00T00:00:00Z", closed_at=" "), pr("2024-03-01", 2)])
    issues = issues_df(spark, [issue("2024-03-01", 1, pr_number=1, pr_merged_at="soon"), issue("2024-03-01", 5_000_000_000)])
    found = quality.lost_field_values(prs, issues).collect()
    assert sorted((r.entity, r.field_name, r.raw_value) for r in found) == [
        ("issues", "number", "5000000000"), ("issues", "pull_request_merged_at", "soon"), ("pull_requests", "additions", "3000000000"),
        ("pull_requests", "closed_at", " "), ("pull_requests", "created_at", "0000-00-00T00:00:00Z"),
    ]
