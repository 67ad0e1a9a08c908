"""Data-quality checks that guard every write.

Parquet enforces no constraint, so the loads check NOT NULL columns, keys and
partition bounds on staged data and refuse to publish when any check fails.
NULLs are counted while the rows are written (:func:`missing_values`), and the
days are known from the folders; only keys take a query of their own.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class DataQualityError(RuntimeError):
    """A table failed a check and was not written."""


def missing_values(required: Sequence[str]) -> list[Column]:
    """Counts of NULLs per required column, as ``null_<column>``."""
    return [F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in required]


def has_repeated_key(df: DataFrame, key: Sequence[str]) -> bool:
    """Whether any two rows share the values of ``key``."""
    return not df.groupBy(*key).agg(F.count(F.lit(1)).alias("rows_of_key")).where("rows_of_key > 1").isEmpty()


def validate(
    df: DataFrame,
    table: str,
    missing: Mapping[str, int],
    key: Sequence[str] = (),
    written_days: Sequence[str] | None = None,
    days: Sequence[dt.date | str] | None = None,
) -> None:
    """Raise :class:`DataQualityError` if a table breaks a declared rule.

    ``missing`` has the number of NULLs by required column, ``written_days``
    the days that the table holds, and ``days`` those that it may hold.
    """
    problems = [f"{n} rows lack {column}" for column, n in missing.items() if n]
    if written_days is not None and days is not None:
        problems += [f"day {day} is out of bounds" for day in sorted(set(written_days) - {str(d) for d in days})]
    if key and not problems and has_repeated_key(df, key):
        problems.append(f"duplicate values of key {tuple(key)}")
    if problems:
        raise DataQualityError(f"{table}: " + "; ".join(problems))
