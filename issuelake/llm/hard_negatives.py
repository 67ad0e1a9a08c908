"""Hard negatives: texts close to an anchor that are labelled differently.

The search reads vectors dimension by dimension, as BOND does, for a few
anchors at once. The dimensions in which these are largest come first. What the
unread dimensions can still add lies between bounds from each column's least
and greatest value, so rows whose possible scores can't matter to any of them
are dropped early, and only the rest are read to the end. Vectors are rounded
to whole numbers first, which makes scores exact.

Rows and anchors are dealt into parts of bounded size. Each pair of parts is
one piece of work, and its few best rows per anchor are merged afterwards.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from issuelake.llm.vectors import dealt, matrix, placed, usable
from issuelake.session import written

#: Rows and anchors of one piece of work.
PART_ROWS, PART_ANCHORS = 4_096, 1_024
#: Dimensions read between two looks at the bounds, and anchors that are scanned together.
DIMENSIONS_AT_ONCE, ANCHORS_AT_ONCE = 16, 16


def scan(columns: np.ndarray, anchors: np.ndarray, may_matter: Callable[[np.ndarray, np.ndarray], np.ndarray], reach: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Inner products of a few anchors with all rows that may matter to one of them, and perhaps some more.

    ``columns`` has one line per dimension, and ``reach`` each one's least and
    greatest value. ``may_matter`` takes the least and greatest possible
    scores, one line per anchor, and says which may matter. Returns the rows
    left and their scores.
    """
    order = np.argsort(-np.abs(anchors).sum(axis=0), kind="stable")
    ends = np.sort(reach[:, None] * anchors, axis=0)
    unread = ends.sum(axis=2, keepdims=True)
    live = np.arange(columns.shape[1])
    scores = np.zeros((len(anchors), len(live)), dtype=columns.dtype)
    for at in range(0, len(order), DIMENSIONS_AT_ONCE):
        read = order[at : at + DIMENSIONS_AT_ONCE]
        scores += anchors[:, read] @ columns[read]
        unread = unread - ends[:, :, read].sum(axis=2, keepdims=True)
        stays = may_matter(scores + unread[0], scores + unread[1]).any(axis=0)
        # Leaving rows out means copying the others, which pays once they are few.
        if 2 * np.count_nonzero(stays) <= len(live):
            live, scores, columns = live[stays], scores[:, stays], columns[:, stays]
        if not len(live):
            break
    return live, scores


def _best(ids: np.ndarray, scores: np.ndarray, most: int) -> np.ndarray:
    """Positions of the highest scores, ties by smaller id."""
    if len(scores) <= most:
        return np.lexsort((ids, -scores))
    high = np.flatnonzero(scores >= np.partition(scores, -most)[-most])
    return high[np.lexsort((ids[high], -scores[high]))[:most]]


def _in_parts(
    rows: DataFrame, n_rows: int, anchors: DataFrame, n_anchors: int, work: Callable[[pa.Table, pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``work`` to every part of rows with every part of anchors."""
    row_parts, anchor_parts = (max(1, math.ceil(n / most)) for n, most in ((n_rows, PART_ROWS), (n_anchors, PART_ANCHORS)))
    every = [F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in (row_parts, anchor_parts)]
    left = rows.select("id", "label", "vector", dealt("place", row_parts).alias("row_part"), every[1].alias("anchor_part"))
    right = anchors.select("*", dealt("place", anchor_parts).alias("anchor_part"), every[0].alias("row_part")).drop("place")
    key = ["row_part", "anchor_part"]
    return left.groupBy(*key).cogroup(right.groupBy(*key)).applyInArrow(work, schema)


def _numbers(rows: pa.Table, anchors: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One line per dimension of the rows, each one's least and greatest value, and the anchors' vectors.

    Floats multiply many times faster, so they are used where they hold every possible score exactly.
    """
    columns = np.ascontiguousarray(matrix(rows.column("vector"), np.int64).T)
    reach, vectors = np.stack([columns.min(axis=1), columns.max(axis=1)]), matrix(anchors.column("vector"), np.int64)
    largest = np.abs(reach.astype(float)).max(axis=0) @ np.abs(vectors.astype(float)).max(axis=0)
    kind = np.float64 if largest < 2**52 else np.int64
    return columns.astype(kind, copy=False), reach.astype(kind), vectors.astype(kind)


def _groups(chosen: np.ndarray) -> list[np.ndarray]:
    return [chosen[at : at + ANCHORS_AT_ONCE] for at in range(0, len(chosen), ANCHORS_AT_ONCE)]


def _nearest_alike(most: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def work(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        found = []
        if len(rows) and len(anchors):
            columns, reach, vectors = _numbers(rows, anchors)
            ids, labels, anchor_ids, anchor_labels = (t.column(name).to_numpy() for t in (rows, anchors) for name in ("id", "label"))
            for label in set(anchors.column("label").to_pylist()):
                alike = np.flatnonzero(labels == label)
                columns_alike = columns[:, alike]
                for group in _groups(np.flatnonzero(anchor_labels == label)):
                    # An anchor's own rows are no company, but may be among the highest scores.
                    enough = most + np.count_nonzero(ids[alike] == anchor_ids[group, None], axis=1).max()

                    def may_matter(least: np.ndarray, greatest: np.ndarray, enough: int = enough) -> np.ndarray:
                        if least.shape[1] <= enough:
                            return np.ones(least.shape, dtype=bool)
                        return greatest >= np.partition(least, -enough, axis=1)[:, [-enough]]

                    live, scores = scan(columns_alike, vectors[group], may_matter, reach)
                    live_ids = ids[alike[live]]
                    for anchor, its_scores in zip(anchor_ids[group].tolist(), scores, strict=True):
                        others = np.flatnonzero(live_ids != anchor)
                        found += [(anchor, int(live_ids[i]), int(its_scores[i])) for i in others[_best(live_ids[others], its_scores[others], most)]]
        return pa.Table.from_arrays([pa.array(c, pa.int64()) for c in (zip(*found, strict=True) if found else ([], [], []))], ["anchor", "other", "score"])

    return work


def _in_windows(most: int, percent: tuple[int, int]) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def work(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        found = []
        if len(rows) and len(anchors):
            columns, reach, vectors = _numbers(rows, anchors)
            ids, labels, anchor_ids, anchor_labels = (t.column(name).to_numpy() for t in (rows, anchors) for name in ("id", "label"))
            # The whole scores that lie within the two percentages of each positive's.
            windows = [
                [(p["number"], low, high) for p in positives if (low := -(-percent[0] * p["score"] // 100)) <= (high := percent[1] * p["score"] // 100)]
                for positives in anchors.column("positives").to_pylist()
            ]
            for group in _groups(np.array([i for i, its in enumerate(windows) if its], dtype=int)):
                bottom = np.array([[min(low for _, low, _ in windows[i])] for i in group])
                top = np.array([[max(high for _, _, high in windows[i])] for i in group])
                live, scores = scan(columns, vectors[group], lambda least, greatest, b=bottom, t=top: (greatest >= b) & (least <= t), reach)
                for i, its_scores in zip(group, scores, strict=True):
                    anchor = int(anchor_ids[i])
                    different = np.flatnonzero((labels[live] != anchor_labels[i]) & (ids[live] != anchor))
                    others, its_scores = ids[live[different]], its_scores[different]
                    for number, low, high in windows[i]:
                        fits = np.flatnonzero((its_scores >= low) & (its_scores <= high))
                        found += [(anchor, number, int(others[k]), int(its_scores[k])) for k in fits[_best(others[fits], its_scores[fits], most)]]
        return pa.Table.from_arrays([pa.array(c, pa.int64()) for c in (zip(*found, strict=True) if found else ([], [], [], []))], ["anchor", "number", "other", "score"])

    return work


def _first(found: DataFrame, keys: list[str], most: int, name: str) -> DataFrame:
    """The ``most`` highest scores per key, ties by smaller id, numbered from 1."""
    order = Window.partitionBy(*keys).orderBy(F.col("score").desc(), "other")
    return found.withColumn(name, F.row_number().over(order)).where(F.col(name) <= most)


def hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    id_col: str = "vec_id",
    label_col: str = "label",
    vector_col: str = "embedding",
    scale: int = 256,
    n_positives: int = 5,
    n_negatives: int = 3,
    percent: tuple[int, int] = (50, 95),
) -> DataFrame:
    """For each anchor and each of its positives, the closest rows of other labels that are not too close.

    Components are multiplied by ``scale`` and rounded down; a score is the
    inner product of such vectors and must fit 64 bits. An anchor's positives
    are the ``n_positives`` highest scores among other rows of its label.
    Negatives score between the two percentages of the positive's score.
    Ties go to the smaller id. Returns ``anchor_id``, ``positive_id``,
    ``rank`` (from 1), ``negative_id``, ``positive_score``, ``negative_score``.

    Rows take no part if their id, label or vector is null or a component is
    null or not finite. Missing components of shorter vectors count as zero.
    Repeated rows count each, but never as company of an anchor with their
    id; of anchors that share an id, the one with the least label and vector
    counts. Other columns are not read, whatever their names.
    """
    vector = F.transform(F.col(vector_col), lambda x: F.floor(x.cast("double") * scale))
    taking_part = F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & usable(F.col(vector_col))
    clean = rows.where(taking_part).select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), vector.alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor")
    )
    clean, n_rows, _ = placed(clean, "vector", "whole-vectors")
    chosen = clean.where("is_anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("kept"), F.min("place").alias("place"))
    anchors = written(chosen.select("id", "kept.label", "kept.vector", "place"), "anchors")
    n_anchors = anchors.count()
    near = _in_parts(clean, n_rows, anchors, n_anchors, _nearest_alike(n_positives), "anchor long, other long, score long")
    positives = written(_first(near, ["anchor"], n_positives, "number"), "positives")
    listed = positives.groupBy("anchor").agg(F.collect_list(F.struct("number", "score")).alias("positives"))
    searching = anchors.join(listed.withColumnRenamed("anchor", "id"), "id")
    found = _in_parts(clean, n_rows, searching, n_anchors, _in_windows(n_negatives, percent), "anchor long, number long, other long, score long")
    ranked = _first(found, ["anchor", "number"], n_negatives, "rank")
    named = positives.select("anchor", "number", F.col("other").alias("positive_id"), F.col("score").alias("positive_score"))
    return ranked.join(named, ["anchor", "number"]).select(
        F.col("anchor").alias("anchor_id"),
        "positive_id",
        "rank",
        F.col("other").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )
