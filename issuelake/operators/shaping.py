"""Conforming a DataFrame to a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns in order, coerced to the declared types.

    Values that do not fit (such as a bigint beyond int) become NULL rather
    than failing the load; absent columns are NULL.
    """
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            src = F.col(field.name)
            cols.append(src.try_cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)
