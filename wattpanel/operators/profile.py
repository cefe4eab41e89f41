"""Table profiles: overview, per-column profile, key overview, value counts, invalid codes."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _nulls_in_row(cols: Sequence[str]):
    return reduce(lambda a, b: a + b, [F.col(c).isNull().cast("long") for c in cols], F.lit(0).cast("long"))


def _short(value: Column) -> Column:
    """Text to compare values by: long ones are replaced by their digest, so that shuffles stay small."""
    return F.when(F.length(value) > 64, F.sha2(value, 256)).otherwise(value)


def dataset_overview(df: DataFrame, name: str) -> DataFrame:
    """rows, columns, duplicate rows beyond the first (NULL equal to NULL), NULL cells and
    their fraction, from one aggregation over identical-row groups (map-side combined)."""
    cols = df.columns
    groups = df.groupBy(*[_short(F.col(f.name)).alias(f.name) if f.dataType.typeName() == "string" else F.col(f.name) for f in df.schema])
    groups = groups.agg(F.count(F.lit(1)).alias("_c"))
    agg = groups.agg(
        F.coalesce(F.sum("_c"), F.lit(0)).alias("n_rows"),
        F.count(F.lit(1)).alias("_distinct"),
        F.coalesce(F.sum(F.col("_c") * _nulls_in_row(cols)), F.lit(0)).alias("n_missing_cells"),
    )
    return agg.select(
        F.lit(name).alias("table_name"),
        F.col("n_rows").cast("long"),
        F.lit(len(cols)).cast("int").alias("n_cols"),
        (F.col("n_rows") - F.col("_distinct")).cast("long").alias("n_duplicate_rows"),
        F.col("n_missing_cells").cast("long"),
        F.coalesce(
            F.try_divide(F.col("n_missing_cells"), F.nullif(F.col("n_rows") * len(cols), F.lit(0))), F.lit(0.0)
        ).alias("missing_fraction"),
    )


def long_values(df: DataFrame, cols: Sequence[str], name_col: str = "column_name") -> DataFrame:
    """One row per (row, column) with the value as text."""
    return df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias(name_col), F.col(c).cast("string").alias("value")) for c in cols])).alias("_kv")
    ).select(f"_kv.{name_col}", "_kv.value")


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: stored type, NULL count, NULL fraction (0 to 1), exact distinct non-NULL
    values; most-missing first, then most distinct, then name."""
    spark = df.sparkSession
    types = spark.createDataFrame([(f.name, f.dataType.simpleString()) for f in df.schema.fields], "column_name string, dtype string")
    per = long_values(df, df.columns).groupBy("column_name").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("value").isNull()).alias("n_missing"),
        F.count_distinct(_short(F.col("value"))).alias("n_unique"),
    )
    prof = types.join(per, "column_name", "left").select(
        "column_name", "dtype",
        F.coalesce("n_missing", F.lit(0)).cast("long").alias("n_missing"),
        F.coalesce(F.try_divide(F.col("n_missing"), F.nullif(F.col("_n"), F.lit(0))), F.lit(0.0)).alias("pct_missing"),
        F.coalesce("n_unique", F.lit(0)).cast("long").alias("n_unique"),
    )
    return prof.orderBy(F.desc("pct_missing"), F.desc("n_unique"), F.asc("column_name"))


def null_shares(df: DataFrame, name_col: str = "column_name") -> DataFrame:
    """NULL share (0 to 100) of every column, from one aggregation."""
    cols = df.columns
    agg = df.agg(F.count(F.lit(1)).alias("_n"), *[F.count_if(F.col(c).isNull()).alias(f"_m{i}") for i, c in enumerate(cols)])
    pct = [
        F.struct(F.lit(c).alias(name_col),
                 F.coalesce(F.try_divide(F.col(f"_m{i}") * 100.0, F.nullif(F.col("_n"), F.lit(0))), F.lit(0.0)).alias("pct"))
        for i, c in enumerate(cols)
    ]
    return agg.select(F.explode(F.array(*pct)).alias("_p")).select("_p.*")


def key_overview(df: DataFrame, keys: Sequence[str], subject: str, top: int = 15) -> DataFrame:
    """(metric, subject, value): rows beyond distinct keys, rows with a NULL key, and the
    `top` columns with the highest NULL percentage."""
    dup = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_c")).agg(
        (F.coalesce(F.sum("_c"), F.lit(0)) - F.count(F.lit(1))).alias("v")
    ).select(F.lit("duplicate_key_rows").alias("metric"), F.lit(subject).alias("subject"), F.col("v").cast("double").alias("value"))
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    nul = df.agg(F.count_if(any_null).alias("v")).select(
        F.lit("null_key_rows").alias("metric"), F.lit(subject).alias("subject"), F.col("v").cast("double").alias("value")
    )
    shares = null_shares(df).orderBy(F.desc("pct"), F.asc("column_name")).limit(top).select(
        F.lit("pct_missing").alias("metric"), F.col("column_name").alias("subject"), F.col("pct").alias("value")
    )
    return dup.unionByName(nul).unionByName(shares)


def value_counts(df: DataFrame, col: str, k: int = 10, value_name: str | None = None) -> DataFrame:
    """The k most frequent values including NULL: rank, value, n; ties by value, NULL first."""
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    order = [F.desc("n"), F.asc_nulls_first(col)]
    top = counts.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        F.col(col).alias(value_name or col), "n",
    )


def invalid_codes(df: DataFrame, col: str, pattern: str = r"^[A-Za-z]{2}\z") -> DataFrame:
    """Distinct non-NULL values not matching `pattern` (case and blanks significant), with counts."""
    return df.where(F.col(col).isNotNull() & ~F.col(col).rlike(pattern)).groupBy(
        F.col(col).alias("state_value")
    ).agg(F.count(F.lit(1)).alias("n"))
