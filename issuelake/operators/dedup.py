"""Keep the newest version of each key.

Top-1 per key is written as ``row_number() == 1`` over a window. Spark plans
it with a partial ``WindowGroupLimit`` before the shuffle, so each map task
forwards at most one row per key and a key seen on many days does not flood a
single reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__version_rank"


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``keys``: the first row under ``order``.

    ``order`` should end with enough tie-breakers for reruns to pick the same
    row; rows still tied are interchangeable for the caller.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RANK, F.row_number().over(w)).where(F.col(_RANK) == 1).drop(_RANK)


def newest_first(*columns: str) -> list[Column]:
    """Descending order on ``columns`` with NULL ranked lowest."""
    return [F.col(c).desc_nulls_last() for c in columns]
