"""Keep one row per key by an explicit order.

Both operators are a `row_number()` window filtered to the first row. Spark plans this
as a window group limit that also runs before the shuffle, so every map task already
keeps only its best row per key: a hot key is reduced inside each task and never
shipped whole to one task. Sorting happens on the narrow order columns, and rows stay
in Tungsten format (no wide struct aggregation buffers).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _first_by(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    w = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def keep_last(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """One row per key (NULL keys compare equal): the row that is last by `order`
    (NULL order values count as earliest)."""
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    return _first_by(df, keys, [c.desc_nulls_last() for c in cols])


def keep_last_delivery(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """`keep_last` for large scans in which a key has few rows.

    Rows are dealt by key first and sorted only then. Sorting before the shuffle would hold a whole
    file split in memory, many times its compressed size, and drop hardly a row."""
    return keep_last(df.repartition(*[F.col(k) for k in keys]), keys, order)


def keep_largest(df: DataFrame, keys: Sequence[str], value: str, tie_break: str) -> DataFrame:
    """One row per key: largest `value`, ties broken by the larger `tie_break`, NULLs last."""
    return _first_by(df, keys, [F.col(value).desc_nulls_last(), F.col(tie_break).desc_nulls_last()])
