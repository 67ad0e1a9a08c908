"""Approximate nearest neighbours by inner product, from a forest of random-projection trees.

Every tree halves a sample of the vectors again and again by random planes.
All vectors are then dropped down every tree into its leaves. A query walks
all trees at once: one priority queue holds the branches not yet taken, and
the one whose planes lie nearest is next, whichever tree it belongs to. The
rows in the leaves it reaches are compared exactly.

How many leaves a search must visit depends on the data, from a few where
vectors form groups to most where they point anywhere. So the number is
measured: some queries are answered exactly, and searches then go as far as
finds the wanted share of those answers.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from issuelake.llm.vectors import dealt, matrix, placed, usable
from issuelake.session import written

N_TREES = 4
#: Vectors per leaf that the trees' depth aims at, and the depth it may not exceed.
LEAF_ROWS, MAX_DEPTH = 1_000, 10
#: Vectors that the planes are fitted on, and queries answered exactly to set how far searches go.
FITTED_ROWS, MEASURED_QUERIES = 20_000, 200
#: Share of the measured queries' true neighbours that a search must find.
RECALL = 0.95
#: Rows and queries of one piece of work.
PART_ROWS, PART_QUERIES = 4_096, 4_096
#: Scores that close may be equal; they are computed again one by one.
ROUNDING = 1e-9


@dataclass(frozen=True)
class Forest:
    """Planes of complete trees. Node n of a tree has the children 2n + 1 and 2n + 2; its leaves come last.

    ``longest`` is the greatest length of any vector. Giving each vector a
    further component that brings it to this length makes the largest inner
    products the nearest points, so planes can tell them apart.
    """

    planes: np.ndarray
    offsets: np.ndarray
    depth: int
    longest: float

    @property
    def inner(self) -> int:
        return (1 << self.depth) - 1

    def raised(self, vectors: np.ndarray) -> np.ndarray:
        missing = np.sqrt(np.maximum(self.longest**2 - (vectors**2).sum(axis=1), 0))
        return np.column_stack([vectors, missing])

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of every vector in every tree, counted through all trees."""
        points, found = self.raised(vectors), []
        for tree, (planes, offsets) in enumerate(zip(self.planes, self.offsets, strict=True)):
            node = np.zeros(len(points), dtype=np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + ((points * planes[node]).sum(axis=1) > offsets[node])
            found.append(node - self.inner + (tree << self.depth))
        return np.stack(found, axis=1)

    def search(self, queries: np.ndarray, n_leaves: int) -> Iterator[list[int]]:
        """The first ``n_leaves`` leaves that each query reaches."""
        points = np.column_stack([queries, np.zeros(len(queries))])
        margins = np.einsum("qd,tnd->qtn", points, self.planes, optimize=True) - self.offsets
        for margin in margins:
            queue, reached = [(0.0, tree, 0) for tree in range(len(self.planes))], []
            while queue and len(reached) < n_leaves:
                distance, tree, node = heapq.heappop(queue)
                while node < self.inner:
                    side = margin[tree, node]
                    near = 2 * node + 1 + (side > 0)
                    heapq.heappush(queue, (distance + side * side, tree, 4 * node + 3 - near))
                    node = near
                reached.append(node - self.inner + (tree << self.depth))
            yield reached


def fit_forest(sample: np.ndarray, longest: float, n_rows: int, n_trees: int = N_TREES) -> Forest:
    """Random planes that each halve the part of the sample that reaches them."""
    depth = min(MAX_DEPTH, max(1, round(math.log2(max(n_rows, 1) / LEAF_ROWS)))) if n_rows > LEAF_ROWS else 0
    random = np.random.default_rng(42)
    inner = (1 << depth) - 1
    planes = random.normal(size=(n_trees, inner, sample.shape[1] + 1))
    planes /= np.linalg.norm(planes, axis=2, keepdims=True)
    forest = Forest(planes, np.zeros((n_trees, inner)), depth, longest)
    points = forest.raised(sample)
    for tree in range(n_trees):
        node = np.zeros(len(points), dtype=np.int64)
        for level in range(depth):
            for at in range((1 << level) - 1, (2 << level) - 1):
                here = np.flatnonzero(node == at)
                along = points[here] @ planes[tree, at]
                if len(here):
                    forest.offsets[tree, at] = np.median(along)
                node[here] = 2 * at + 1 + (along > forest.offsets[tree, at])
    return forest


BEST = "array<struct<distance: double, id: bigint>>"
BEST_ARROW = pa.list_(pa.struct([("distance", pa.float64()), ("id", pa.int64())]))


def _best(ids: np.ndarray, vectors: np.ndarray, vector: np.ndarray, rough: np.ndarray, most: int) -> list[dict]:
    """The nearest rows of one query by exact scores, ties by smaller id. ``rough`` scores may be a little off, or minus infinity."""
    if len(rough) > most:
        least = np.partition(rough, -most)[-most]
        close = np.flatnonzero((rough >= least - ROUNDING * max(1.0, abs(least))) & (rough > -np.inf)) if least > -np.inf else np.flatnonzero(rough > -np.inf)
    else:
        close = np.flatnonzero(rough > -np.inf)
    scores = (vectors[close] * vector).sum(axis=1)
    first = np.lexsort((ids[close], -scores))[:most]
    return [{"distance": 0.0 - score, "id": at} for score, at in zip(scores[first].tolist(), ids[close[first]].tolist(), strict=True)]


def _merged(found: DataFrame, most: int, copies: int) -> DataFrame:
    """The ``most`` nearest rows per query over all pieces of work; a row can have been found up to ``copies`` times.

    The pieces are merged in two steps, so that no list grows long.
    """
    for keys in (["query", F.pmod("piece", F.lit(64)).alias("piece")], ["query"]):
        nearest = F.slice(F.sort_array(F.flatten(F.collect_list("best"))), 1, most * copies)
        found = found.groupBy(*keys).agg(F.slice(F.array_distinct(nearest), 1, most).alias("best"))
    return found


def _exact(queries: list[tuple[int, np.ndarray]], most: int):
    """Compare a few queries with all rows."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, vectors = batch.column("id").to_numpy(), matrix(batch.column("vector"), np.float64)
            best = [_best(ids, vectors, v, np.where(ids == query, -np.inf, vectors @ v), most) for query, v in queries]
            pieces = [pa.array([query for query, _ in queries], pa.int64()), pa.array([len(ids)] * len(queries), pa.int64()), pa.array(best, BEST_ARROW)]
            yield pa.RecordBatch.from_arrays(pieces, ["query", "piece", "best"])

    return work


def leaves_to_visit(rows: DataFrame, queries: DataFrame, forest: Forest, most: int, recall: float = RECALL) -> int:
    """How many leaves a search must visit to find the share ``recall`` of true neighbours, from a bounded number of queries."""
    asked = queries.orderBy(F.xxhash64("place")).limit(MEASURED_QUERIES).select("id", "vector").collect()
    asked = [(q.id, np.array(q.vector, dtype=np.float64)) for q in asked]
    if not asked:
        return 1
    answers = _merged(rows.select("id", "vector").mapInArrow(_exact(asked, most), f"query long, piece long, best {BEST}"), most, 1)
    true = answers.select("query", F.explode("best.id").alias("id")).join(rows.select("id", "leaves"), "id").select("query", "leaves").collect()
    orders = forest.search(np.stack([v for _, v in asked]), len(forest.planes) << forest.depth)
    visits = {query: {leaf: at for at, leaf in enumerate(order, 1)} for (query, _), order in zip(asked, orders, strict=True)}
    needed = sorted(min(visits[row.query][leaf] for leaf in row.leaves) for row in true)
    return needed[math.ceil(recall * len(needed)) - 1] if needed else 1


def shelves(sizes: dict[int, int], forest: Forest) -> list[tuple[int, int]]:
    """Where each leaf's rows lie: the first of its shelves and their number.

    A shelf holds about ``PART_ROWS`` rows: several small leaves of one tree, or a part of a large one.
    """
    places, shelf, filled = [], -1, PART_ROWS
    for leaf in range(len(forest.planes) << forest.depth):
        size = sizes.get(leaf, 0)
        if filled + size > PART_ROWS or leaf >> forest.depth != (leaf - 1) >> forest.depth:
            shelf, filled = shelf + 1, 0
        needed = max(1, math.ceil(size / PART_ROWS))
        places.append((shelf, needed))
        shelf += needed - 1
        filled += size
    return places


def _visit(forest: Forest, places: list[tuple[int, int]], n_leaves: int):
    """One row per query and shelf that its search reaches, with the leaves to look at there."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, shelf, looked_at = [], [], []
            for row, reached in enumerate(forest.search(matrix(batch.column("vector"), np.float64), n_leaves)):
                there: dict[int, list[int]] = {}
                for leaf in reached:
                    first, n = places[leaf]
                    for s in range(first, first + n):
                        there.setdefault(s, []).append(leaf)
                at += [row] * len(there)
                shelf += there.keys()
                looked_at += there.values()
            taken = batch.select(["query", "query_part", "vector"]).take(pa.array(at, pa.int64()))
            yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(shelf, pa.int64()), pa.array(looked_at, pa.list_(pa.int64()))], [*taken.schema.names, "shelf", "leaves"])

    return work


def _compare(most: int):
    """The nearest rows on a shelf for every query that comes to it."""

    def work(rows: pa.Table, queries: pa.Table) -> pa.Table:
        asked, best, pieces = queries.column("query").to_pylist(), [], queries.column("shelf")
        if len(rows) and len(queries):
            ids, leaves, vectors = rows.column("id").to_numpy(), rows.column("leaf").to_numpy(), matrix(rows.column("vector"), np.float64)
            wanted = matrix(queries.column("vector"), np.float64)
            for query, vector, looked_at in zip(asked, wanted, queries.column("leaves").to_pylist(), strict=True):
                seen = np.flatnonzero(np.isin(leaves, looked_at) & (ids != query))
                best.append(_best(ids[seen], vectors[seen], vector, vectors[seen] @ vector, most))
        else:
            asked, pieces = [], pa.array([], pa.int64())
        return pa.Table.from_arrays([pa.array(asked, pa.int64()), pieces, pa.array(best, BEST_ARROW)], ["query", "piece", "best"])

    return work


def nearest(
    rows: DataFrame,
    is_query: Column,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    most: int = 20,
    n_trees: int = N_TREES,
    recall: float = RECALL,
) -> DataFrame:
    """For every row that is a query, the ``most`` other rows found with the largest inner products.

    Returns ``query_id``, ``rank`` (from 1), the neighbour under ``id_col``
    and ``score``, the exact inner product; ties go to the smaller id. All
    rows are indexed; the planes are fitted on at most ``FITTED_ROWS`` rows,
    and the length of searches is set so that at most ``MEASURED_QUERIES``
    queries find the share ``recall`` of their true neighbours.

    Rows take no part if their id or vector is null, a component is null or
    not finite, or all are zero. Missing components of shorter vectors count
    as zero. A row is no neighbour of a query with its id; repeated rows are
    found once. Other columns are not read, whatever their names.
    """
    vector = F.col(vector_col)
    taking_part = F.col(id_col).isNotNull() & usable(vector) & F.exists(vector, lambda x: x != 0)
    clean = rows.where(taking_part).select(
        F.col(id_col).cast("long").alias("id"), vector.alias("vector"), F.coalesce(is_query, F.lit(False)).alias("is_query")
    )
    clean, n_rows, dimensions = placed(clean, "vector", "vectors")
    longest = clean.agg(F.max(F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x)))).first()[0] or 0.0
    sample = clean.orderBy(F.xxhash64("place")).limit(FITTED_ROWS).select("vector").toArrow().column("vector")
    forest = fit_forest(matrix(sample, np.float64).reshape(len(sample), dimensions), longest, n_rows, n_trees)

    def drop_down(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = forest.leaves(matrix(batch.column("vector"), np.float64)).tolist()
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaves, pa.list_(pa.int64()))], [*batch.schema.names, "leaves"])

    vector_type = clean.schema["vector"].dataType.simpleString()
    index = written(clean.mapInArrow(drop_down, f"id long, vector {vector_type}, is_query boolean, place long, leaves array<long>"), "forest-index")
    queries = written(index.where("is_query").groupBy("id").agg(F.min("vector").alias("vector"), F.min("place").alias("place")), "queries")
    n_leaves = leaves_to_visit(index, queries, forest, most, recall)
    # One row per leaf of the forest.
    sizes = {r[0]: r[1] for r in index.select(F.explode("leaves").alias("leaf")).groupBy("leaf").count().collect()}
    places = shelves(sizes, forest)
    query_parts = max(1, math.ceil(queries.count() / PART_QUERIES))
    asked = queries.select(F.col("id").alias("query"), dealt("place", query_parts).alias("query_part"), "vector")
    visits = asked.mapInArrow(_visit(forest, places, n_leaves), f"query long, query_part int, vector {vector_type}, shelf long, leaves array<long>")
    on_shelves = F.array(*[F.struct(F.lit(first).cast("long").alias("first"), F.lit(n).alias("parts")) for first, n in places])
    stored = index.select("id", "vector", "place", F.explode("leaves").alias("leaf")).withColumn("at", F.get(on_shelves, F.col("leaf").cast("int")))
    stored = stored.select(
        "id", "vector", "leaf", (F.col("at.first") + dealt("place", F.col("at.parts"))).alias("shelf"), F.explode(F.sequence(F.lit(0), F.lit(query_parts - 1))).alias("query_part")
    )
    found = stored.groupBy("shelf", "query_part").cogroup(visits.groupBy("shelf", "query_part")).applyInArrow(_compare(most), f"query long, piece long, best {BEST}")
    ranked = _merged(found, most, n_trees).select("query", F.posexplode("best").alias("at", "one"))
    return ranked.select(
        F.col("query").alias("query_id"), (F.col("at") + 1).alias("rank"), F.col("one.id").alias(id_col), (F.lit(0.0) - F.col("one.distance")).alias("score")
    )
