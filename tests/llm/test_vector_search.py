"""Hard negatives and nearest neighbours against plain searches, on made-up vectors."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from issuelake.llm import hard_negatives, neighbours

SCHEMA = "vec_id long, embedding array<float>, label int, place string"
NAN = float("nan")
#: Rows that take no part.
UNUSABLE = [(300, None, 1, "x"), (301, [1.0, None], 1, "x"), (302, [NAN, 1.0], 1, "x"), (303, [math.inf, 1.0], 2, "x"), (None, [1.0, 1.0], 1, "x")]


def made_rows(n: int, dimensions: int, copies: int = 40) -> list[tuple]:
    """Random vectors with labels, of which some are copies of the first."""
    vectors = np.random.default_rng(3).normal(size=(n, dimensions)).astype(np.float32)
    vectors[n - copies :] = vectors[0]
    return [(i, v.tolist(), i % 3, "clashes") for i, v in enumerate(vectors)]


def plain_negatives(rows: list[tuple], step: int) -> set[tuple]:
    whole = [(i, label, [math.floor(256 * x) for x in v]) for i, v, label, _ in rows]
    found = set()
    for anchor, label, vector in whole:
        if anchor % step:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v, strict=False)), i, other) for i, other, v in whole if i != anchor)
        for minus, positive, _ in [s for s in scored if s[2] == label][:5]:
            fits = [(-m, i) for m, i, other in scored if other != label and -50 * minus <= -100 * m <= -95 * minus]
            found |= {(anchor, positive, rank, i, -minus, score) for rank, (score, i) in enumerate(fits[:3], 1)}
    return found


def test_negatives_equal_a_plain_search(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "PART_ROWS", 50)
    monkeypatch.setattr(hard_negatives, "PART_ANCHORS", 7)
    rows = [*made_rows(250, 20), (260, [0.5], 1, "short"), (270, [], 2, "no components")]
    found = hard_negatives.hard_negatives(spark.createDataFrame([*rows, *UNUSABLE, (304, [9.0, 9.0], None, "x")], SCHEMA), F.col("vec_id") % 10 == 0).collect()
    assert len(found) == len(set(found)) > 100
    assert set(map(tuple, found)) == plain_negatives(rows, 10)


def test_anchors_are_scanned_together(monkeypatch):
    scanned = []
    scan = hard_negatives.scan
    monkeypatch.setattr(hard_negatives, "scan", lambda *given: scanned.append(1) or scan(*given))
    # The larger scores don't fit a float; ids repeat, also those of anchors.
    for size in (100, 2**29):
        vectors = np.random.default_rng(5).integers(-size, size, (90, 20))
        ids, labels = np.arange(90) % 80, np.arange(90) % 80 % 2
        rows = pa.table({"id": ids, "label": labels, "vector": list(vectors)})
        found = hard_negatives._nearest_alike(3)(rows, rows.slice(0, 30)).to_pylist()
        want = []
        for anchor in range(30):
            scores = [(-sum(int(a) * int(b) for a, b in zip(vectors[anchor], v, strict=True)), int(i)) for i, v in zip(ids, vectors, strict=True) if i != anchor and i % 2 == anchor % 2]
            want += [(anchor, i, -score) for score, i in sorted(scores)[:3]]
        assert sorted(tuple(f.values()) for f in found) == sorted(want)
    # Fifteen anchors have each label.
    assert len(scanned) == 4


def plain_neighbours(rows: list[tuple], step: int, most: int) -> dict[int, list[int]]:
    ids, vectors = np.array([r[0] for r in rows]), np.array([r[1] for r in rows], dtype=np.float64)
    found = {}
    for query, vector in zip(ids, vectors, strict=True):
        if query % step == 0:
            order = np.lexsort((ids, -(vectors * vector).sum(axis=1)))
            found[int(query)] = [int(i) for i in ids[order] if i != query][:most]
    return found


@pytest.mark.parametrize("lengths", ["equal", "mixed"])
def test_neighbours_reach_the_wanted_recall(spark, monkeypatch, lengths):
    for name, value in (("LEAF_ROWS", 50), ("PART_ROWS", 120), ("PART_QUERIES", 30), ("FITTED_ROWS", 400)):
        monkeypatch.setattr(neighbours, name, value)
    rows = made_rows(1_500, 12, copies=300)
    if lengths == "mixed":
        rows = [(i, (np.array(v) * (1 + i % 4)).tolist(), label, place) for i, v, label, place in rows]
    true = plain_neighbours(rows, 20, 10)
    table = spark.createDataFrame([*rows, *UNUSABLE, (400, [0.0] * 12, 1, "zero")], SCHEMA)
    found: dict[int, list] = {}
    for row in neighbours.nearest(table, F.col("vec_id") % 20 == 0, most=10).orderBy("query_id", "rank").collect():
        found.setdefault(row.query_id, []).append(row)
    assert found.keys() == true.keys()
    assert all([r["rank"] for r in best] == list(range(1, 11)) for best in found.values())
    assert all([(-r.score, r.vec_id) for r in best] == sorted((-r.score, r.vec_id) for r in best) for best in found.values())
    assert sum(len({r.vec_id for r in found[q]} & set(true[q])) for q in true) >= 0.9 * 10 * len(true)
    vectors = {i: np.array(v, dtype=np.float32).astype(float) for i, v, _, _ in rows}
    assert all(r.score == pytest.approx((vectors[r.query_id] * vectors[r.vec_id]).sum(), rel=1e-12) for best in found.values() for r in best)


def test_few_or_no_rows(spark):
    few = spark.createDataFrame([(0, [1.0, 2.0], 1, ""), (20, [1.0], 1, ""), (21, [3.0, 0.0], 1, ""), (21, [3.0, 0.0], 1, "")], SCHEMA)
    found = neighbours.nearest(few, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect()
    assert list(map(tuple, found)) == [(0, 1, 21, 3.0), (0, 2, 20, 1.0), (20, 1, 21, 3.0), (20, 2, 0, 1.0)]
    for table in (few.limit(0), few.where("vec_id = 0")):
        assert neighbours.nearest(table, F.col("vec_id") % 20 == 0).collect() == []
        assert hard_negatives.hard_negatives(table, F.col("vec_id") % 20 == 0).collect() == []
