"""Landed files, stored tables and reports fit together, and history follows hand-written examples."""

from __future__ import annotations

import json

import pytest
from builders import API, day, issue, issues_df, pr, prs_df

from issuelake import jobs
from issuelake.plans import batch, silver


@pytest.fixture()
def stored(spark, tmp_path):
    """A tables folder and a warehouse loaded from it."""
    prs = [
        pr("2024-03-01", 1, labels=[(1, "bug")], milestone=(3, "v1"), closed_at="2024-03-01T14:00:00Z", state="closed"),
        pr("2024-03-02", 2, labels=[(1, "bug"), (2, "docs")], milestone=(3, "v1"), additions=30),
    ]
    tables_dir, warehouse = str(tmp_path / "tables"), str(tmp_path / "warehouse")
    prs_df(spark, prs).write.parquet(f"{tables_dir}/pr_exports.parquet")
    issues_df(spark, [issue("2024-03-01", 1, pr_number=1)]).write.parquet(f"{tables_dir}/issue_exports.parquet")
    counts = {(str(r.integrated_at), r.table_name): r.row_count for r in jobs.backfill_all_days(spark, tables_dir, warehouse).collect()}
    assert counts[("2024-03-02", "pull_requests_labels")] == 2
    return tables_dir, warehouse


def test_reports_and_views_read_stored_tables(spark, stored, tmp_path):
    tables_dir, warehouse = stored
    # No exports stand in this folder, so the rows can only come from the warehouse.
    nowhere = str(tmp_path / "nowhere")
    assert [tuple(r) for r in jobs.report_open_hours(spark, nowhere, warehouse).collect()] == [(4,)]
    lines = jobs.report_milestone_lines(spark, nowhere, warehouse).collect()
    assert [(r.milestone_title, float(r.avg_total_lines_changed), float(r.median_total_lines_changed)) for r in lines] == [("v1", 22.0, 22.0)]
    assert lines == jobs.report_milestone_lines(spark, tables_dir).collect()
    labels = [(r.label_name, r["count"]) for r in jobs.report_label_distribution(spark, nowhere, warehouse).collect()]
    assert labels == [("bug", 2), ("docs", 1)]
    views = {r.view_name: r.row_count for r in jobs.register_report_views(spark, nowhere, warehouse).collect()}
    assert views == {"issues": 1, "pull_requests": 2, "pull_requests_labels": 3, "pull_requests_metrics": 2}


def test_landed_days_load_into_the_warehouse(spark, tmp_path):
    record = {
        "id": 5, "number": 1, "state": "open", "title": "A change", "url": f"{API}/acme/api/pulls/1",
        "created_at": "2024-03-01T10:00:00Z", "labels": [{"id": 1, "name": "bug", "default": True}],
    }
    folder = tmp_path / "landing" / "entity=pull_requests" / "day=2024-03-01"
    folder.mkdir(parents=True)
    (folder / "a.jsonl").write_text(json.dumps(record) + "\n" + json.dumps(record | {"number": 2, "title": None, "labels": []}) + "\n")
    warehouse = str(tmp_path / "warehouse")
    counts = jobs.load_landed_days(spark, str(tmp_path / "landing"), warehouse).collect()
    assert sorted((r.table_name, r.row_count) for r in counts) == [("pull_requests", 1), ("pull_requests_labels", 1)]
    rejected = batch.read_quarantine(spark, batch.Warehouse(warehouse)).collect()
    assert [(r.number, r.reason) for r in rejected] == [(2, "missing_title")]


def test_number_beyond_int_is_set_aside(spark, warehouse):
    prs = prs_df(spark, [pr("2024-03-01", 1), pr("2024-03-01", 2**40)])
    wh = batch.Warehouse(warehouse)
    batch.load_days(spark, wh, ["2024-03-01"], raw_prs=prs)
    assert [r.number for r in batch.read_silver(spark, wh, "pull_requests").collect()] == [1]
    assert [(r.number, r.reason) for r in batch.read_quarantine(spark, wh).collect()] == [(2**40, "missing_number")]
