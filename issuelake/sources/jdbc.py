"""Publishing tables to, and reading them from, a relational database over JDBC.

Publishing truncates and refills an existing target table, so its
definition (types, keys, grants) survives; the first publish creates it.
Reads are split into ranges of a numeric key so several tasks read at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def publish_table(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Replace the rows of ``table`` with ``df``, keeping the table definition."""
    props = {"truncate": "true", **(properties or {})}
    df.write.jdbc(url, table, mode="overwrite", properties=props)


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    key: str | None = None,
    slices: int = 1,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read ``table``; with ``key`` and ``slices > 1``, in that many key ranges.

    The bounds come from one min/max query. Spark's range reads put rows
    outside the bounds into the first and last slice, so every row is read
    exactly once whatever the number of slices.
    """
    props = dict(properties or {})
    if key is None or slices <= 1:
        return spark.read.jdbc(url, table, properties=props)
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) bounds", properties=props
    ).first()
    lo, hi = bounds[0], bounds[1]
    if lo is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(
        url,
        table,
        column=key,
        lowerBound=int(lo),
        upperBound=int(hi) + 1,
        numPartitions=int(slices),
        properties=props,
    )
