"""Landed files and zipped exports built here, broken ones included."""

from __future__ import annotations

import datetime as dt
import io
import json
import zipfile

from pyspark.sql import functions as F

from issuelake import jobs
from issuelake.plans import batch
from issuelake.sources import archives

DAY = dt.date(2024, 3, 2)
REC = {"id": 1, "number": 7, "state": "open", "title": "t", "url": "https://x/repos/a/b/pulls/7",
       "labels": [{"default": True, "id": 3, "name": "bug"}], "milestone": {"number": 1, "title": "9.5"},
       "additions": 4}


def _files(spark, rows):
    return spark.createDataFrame(rows, "path string, entity string, export_day date, content string")


# Made-up JSON Lines content with deliberately broken lines.
JSONL = '{"id": 1}\n\nnot json\n[1]\n  {"id": 2}  \n'


def _zip(members: dict[str, str], cut: int | None = None) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for name, text in members.items():
            zf.writestr(name, text)
    data = buf.getvalue()
    return data[:cut] if cut else data


def test_members_are_read_in_pieces(monkeypatch):
    monkeypatch.setattr(archives, "CHUNK_CHARS", 3)

    def pieces(text, size):
        return iter([text[i : i + size] for i in range(0, len(text), size)])

    values = [{"a": "]\\\"}[", "b": [1, {"c": None}]}, 12345, "é 🙂", [], {}, -0.5e3, True]
    for size in (1, 2, 7, 1000):
        text = json.dumps(values, indent=1, ensure_ascii=False)
        assert [json.loads(e) for e in archives.array_elements(pieces(text, size))] == values
        assert list(archives.array_elements(pieces(" [ ] ", size))) == []
        for broken in ("", "[", "[1", "[1,]", "[1 2]", "[1] 2", "{}", "[NaN]", '["a]', "[1]]", "[,1]"):
            try:
                list(archives.array_elements(pieces(broken, size)))
            except ValueError:
                continue
            raise AssertionError(broken)
        assert list(archives.object_lines(pieces('{"a": 1}\n\n \t {"b": 2} \r\n', size))) == ['{"a": 1}', '{"b": 2}']


def test_long_members_leave_a_task_in_pieces(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(archives, "PIECE_CHARS", 200)
    members = {"issues/2024-03-01/a.json": json.dumps([REC] * 50), "issues/2024-03-02/b.json": json.dumps([REC] * 50) + "x"}
    packed = spark.createDataFrame([("a.zip", "issues", DAY, bytearray(_zip(members)))], "archive_name string, entity string, export_day date, content binary")
    # The function is called here, as workers would not see the smaller limit.
    found = [row for frame in archives._unzip([packed.withColumn("archive", F.lit(1)).toPandas()]) for row in frame.itertuples()]
    assert len([r for r in found if r.lines]) > 20 and max(len(r.lines) for r in found if r.lines) < 1_000
    report, _ = archives.land_zip_exports(spark, packed, str(tmp_path))
    assert sorted((r.member_name[-6:], r.records) for r in report.collect()) == [("a.json", 50), ("b.json", None)]
    assert spark.read.text(str(tmp_path)).count() == 50


def _export_folders(root):
    """Made-up exports, some deliberately broken: two layouts side by side, two sources."""
    pull = {**REC, "created_at": "2024-03-01T10:00:00Z", "updated_at": "2024-03-01T10:00:00Z"}
    issue = {**pull, "id": 50, "repository_url": "https://x/repos/a/b"}
    files = {
        "one/pull_requests/2024-03-01/a.json": json.dumps([pull, {**pull, "id": 2, "number": 8}, {**pull, "number": "9"}], indent=2),
        "one/pull_requests/2024-03-01/b.jsonl": json.dumps({**pull, "title": "newer", "updated_at": "2024-03-01T11:00:00Z"}) + "\n{broken\n",
        "one/pull_requests/2024-03-01/c.json": "[{",
        "one/pull_requests/2024-03-02/a.json": json.dumps([{**pull, "state": "closed"}]),
        "two/issues/2024-03-01/a.jsonl": json.dumps(issue),
        "two/issues/2024-03-03/a.json": "[]",
        "two/issues/latest/a.json": json.dumps([issue]),
        "two/notes/2024-03-01/a.json": json.dumps([issue]),
        "two/issues/2024-03-01/readme.txt": "not an export",
    }
    for name, text in files.items():
        path = root / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text)


def test_export_folders_load_by_day(spark, tmp_path):
    _export_folders(tmp_path / "exports")
    root, warehouse = f"{tmp_path}/exports/*", str(tmp_path / "warehouse")

    def load(*days):
        rows = jobs.load_export_folders(spark, root, *days, warehouse=warehouse).collect()
        return sorted((r.entity, str(r.integrated_at), r.number, r.title, r.state) for r in rows)

    first = [("issues", "2024-03-01", 7, "t", "open"), ("pull_requests", "2024-03-01", 7, "newer", "open"), ("pull_requests", "2024-03-01", 8, "t", "open")]
    assert load("2024-03-01", "2024-03-01") == first
    wh = batch.Warehouse(warehouse)
    assert batch.read_silver(spark, wh, "pull_requests").count() == 2
    for _ in range(2):
        assert load() == sorted([*first, ("pull_requests", "2024-03-02", 7, "t", "closed")])
    broken = batch.read_unreadable(spark, wh).collect()
    assert sorted((r.path.split("/")[-1], r.line_number, str(r.export_day)) for r in broken) == [("b.jsonl", 2, "2024-03-01"), ("c.json", None, "2024-03-01")]
    assert [(r.reason, r.id) for r in batch.read_quarantine(spark, wh).collect()] == [("missing_number", 1)]
