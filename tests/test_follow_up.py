"""What teams follow up on: unapproved merges, repeated issues, disagreeing exports, odd loads."""

from __future__ import annotations

import io
import json
import zipfile

from builders import API, day, issue, issues_df, pr, prs_df

from issuelake import jobs
from issuelake.plans import duplicates, people, quality, silver


def test_verdicts_at_the_time_of_the_merge(spark):
    merged = {n: pr("2024-03-02", n, state="closed", merged_at="2024-03-02T12:00:00Z") for n in range(1, 8)}
    raw = prs_df(spark, [*merged.values(), pr("2024-03-02", 8)])
    # (pull request, reviewer, hour, state); the author of every pull request is user 7.
    given = [
        (1, 20, "09", "APPROVED"), (1, 20, "10", "COMMENTED"),
        (2, 20, "09", "approved"), (2, 20, "10", "DISMISSED"),
        (3, 20, "13", "APPROVED"),
        (4, 7, "09", "APPROVED"),
        (5, 20, "09", "CHANGES_REQUESTED"), (5, 21, "10", "COMMENTED"),
        (6, None, "09", "CHANGES_REQUESTED"), (6, None, "10", "CHANGES_REQUESTED"),
    ]
    rows = [(i, 1_000_000 + n, None if who is None else (who,), f"2024-03-02T{hour}:00:00Z", s) for i, (n, who, hour, s) in enumerate(given)]
    reviews = spark.createDataFrame(rows, "id long, pull_request_id long, user struct<id: long>, submitted_at string, state string")
    current = silver.current_pull_requests(silver.silver_pull_requests(raw))
    found = people.merges_without_approval(current, raw, reviews).collect()
    assert sorted((r.number, r.reviewers, r.changes_requested) for r in found) == [
        (2, 1, 0), (3, 0, 0), (4, 0, 0), (5, 2, 1), (6, 2, 2), (7, 0, 0),
    ]


def test_most_similar_earlier_title_wins(spark):
    titles = {
        1: "Crash on startup", 2: "crash, on STARTUP!", 3: "Crash on startup again", 4: "...", 5: None, 6: "...",
        7: "again: startup on crash crash", 8: "Something else",
    }
    states = {1: "closed", 7: "OPEN"}
    rows = [
        (None if n == 5 else "acme/api", n, None, states.get(n, "open"), title) for n, title in titles.items()
    ] + [("acme/web", 9, None, "open", "Crash on startup"), ("acme/api", 0, 0, "open", "Crash on startup")]
    issues = spark.createDataFrame(rows, "repo_name string, number int, pull_request_number long, state string, title string")
    found = duplicates.likely_duplicate_issues(issues).collect()
    assert sorted((r.number, r.duplicate_of, r.similarity) for r in found) == [(2, 1, 1.0), (3, 1, 0.75), (7, 3, 1.0)]


def test_audit_lists_days_without_exports(spark):
    prs = [pr("2024-03-01", 1), pr("2024-03-01", 1), pr("2024-03-01", 2, title=None), pr("2024-03-03", 3)]
    audit = quality.audit_daily_loads(prs_df(spark, prs), issues_df(spark, [])).orderBy("export_day").collect()
    assert [tuple(r)[2:] for r in audit] == [(3, 1, 1, 1, None, False), (0, 0, 0, 0, 3.0, True), (1, 0, 0, 1, 1.5, False)]


def test_disagreeing_fields_are_listed(spark):
    prs = [pr("2024-03-01", 1, title="Old", labels=[(1, "bug"), (2, "docs")]), pr("2024-03-01", 2, title="An issue")]
    issues = [
        issue("2024-03-01", 1, title="New", labels=[(2, "documentation"), (1, "bug"), (1, "bug")], updated_at="2024-03-02T00:00:00Z"),
        issue("2024-03-01", 2, labels=[], state="OPEN"),
    ]
    found = quality.reconcile_prs_with_issue_records(
        silver.silver_pull_requests(prs_df(spark, prs)), silver.silver_issues(issues_df(spark, issues))
    )
    assert [(r.number, r.field, r.newer) for r in found.collect()] == [(1, "title", "issue")]


def _zipped(members: dict[str, list[dict]]) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as archive:
        for name, records in members.items():
            archive.writestr(name, json.dumps(records))
    return out.getvalue()


def test_zipped_exports_become_metrics(spark, tmp_path):
    pull = {"state": "closed", "title": "A change", "created_at": "2024-03-01T10:00:00Z", "closed_at": "2024-03-01T12:00:00Z"}
    first = {"id": 1, "number": 1, "url": f"{API}/acme/api/pulls/1", **pull}
    second = {"id": 2, "number": 2, "url": f"{API}/acme/api/pulls/2", **pull}
    record = {
        "id": 9, "number": 1, "repository_url": f"{API}/acme/api", "state": "open", "title": "A change",
        "created_at": "2024-03-01T10:00:00Z", "pull_request": {"url": f"{API}/acme/api/pulls/1"},
    }
    path = "pull_requests/2024-03-01/part.json"
    archives = [
        ("a.zip", "pull_requests", day("2024-03-01"), _zipped({path: [first], "issues/2024-03-02/part.json": [record]})),
        ("b.zip", "pull_requests", day("2024-03-05"), _zipped({path: [second], "pull_requests/someday/part.json": [second]})),
        # Made-up bytes that are no zip archive.
        ("c.zip", "pull_requests", day("2024-03-01"), b"not a zip"),
    ]
    schema = "archive_name string, entity string, export_day date, content binary"
    spark.createDataFrame(archives, schema).write.parquet(f"{tmp_path}/export_archives.parquet")
    folders = str(tmp_path / "landing"), str(tmp_path / "warehouse")
    for _ in range(2):
        metrics = jobs.metrics_from_zip_exports(spark, str(tmp_path), *folders).collect()
        assert sorted((r.pull_requests_id, r.issue_id, r.pull_request_lead_time_mins) for r in metrics) == [(1, 9, 120.0), (2, None, 120.0)]
