"""Distributed statistics: global positions, exact quantiles, summaries, z-scores, histograms.

Exact quantiles avoid Spark's `percentile` aggregate, which buffers every value of a
group inside one task. Instead equal values are counted first, and only the distinct ones
are range-sorted across the cluster. So neither a hot group nor a hot value fills a task; running
sums of the counts tell which value stands at the positions that a quantile needs.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattpanel.sources.store import materialize

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the partition id above bit 33


def with_global_index(df: DataFrame, order: Sequence[str | Column], name: str = "_pos") -> DataFrame:
    """Attach the 0-based position of each row in the global order `order`.

    The sort is range-partitioned; the sorted rows with their partition-encoded ids are
    written once to the shared checkpoint folder so the ids stay fixed, then per-partition counts
    (one small row per partition) give each partition's offset.
    """
    ordered = materialize(df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()), "ordered")
    ordered = ordered.withColumn("_pid", F.shiftright("_mid", _LOCAL_BITS)).withColumn(
        "_local", F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    )
    counts = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (
        ordered.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast("long"))
        .drop("_mid", "_pid", "_local", "_offset")
    )


def exact_quantiles(
    df: DataFrame,
    value: str,
    probs: Mapping[str, float],
    groups: Sequence[str] = (),
) -> DataFrame:
    """Quantiles by linear interpolation between order statistics (numpy's default),
    one row per group that has at least one non-NULL value, one column per name in `probs`."""
    keys = list(groups) or ["_all"]
    v = df.withColumn("_all", F.lit(0)).select(*keys, F.col(value).cast("double").alias("_v")).where("_v is not null")
    counts = v.groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_n"))
    ordered = materialize(counts.orderBy(*keys, "_v").withColumn("_mid", F.monotonically_increasing_id()), "ordered")
    ordered = ordered.withColumn("_pid", F.shiftright("_mid", _LOCAL_BITS))
    earlier = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ordered.groupBy("_pid").agg(F.sum("_n").alias("_rows")).select(
        "_pid", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset"))
    smaller = Window.partitionBy("_pid").orderBy("_mid").rowsBetween(Window.unboundedPreceding, -1)
    placed = ordered.withColumn("_before", F.coalesce(F.sum("_n").over(smaller), F.lit(0))).join(F.broadcast(offsets), "_pid")
    placed = placed.select(*keys, "_v", "_n", (F.col("_before") + F.col("_offset")).alias("_pos"))
    bounds = placed.groupBy(*keys).agg(F.min("_pos").alias("_start"), F.sum("_n").alias("_total"))
    ranked = null_safe_join(placed, bounds, keys).withColumn("_first", F.col("_pos") - F.col("_start"))

    def at(position: Column) -> Column:
        return F.max(F.when((F.col("_first") <= position) & (position < F.col("_first") + F.col("_n")), F.col("_v")))

    picked = []
    for i, p in enumerate(probs.values()):
        h = (F.col("_total") - 1) * F.lit(float(p))
        picked += [at(F.floor(h)).alias(f"_lo{i}"), at(F.ceil(h)).alias(f"_hi{i}"), F.max(h - F.floor(h)).alias(f"_frac{i}")]
    found = ranked.groupBy(*keys).agg(*picked)
    return found.select(*groups, *[
        (F.col(f"_lo{i}") + F.col(f"_frac{i}") * (F.col(f"_hi{i}") - F.col(f"_lo{i}"))).alias(k) for i, k in enumerate(probs)])


def scalar_quantiles(df: DataFrame, value: str, probs: Mapping[str, float]) -> dict[str, float | None]:
    """Whole-column exact quantiles returned as Python numbers (one small row)."""
    row = exact_quantiles(df, value, probs).first()
    if row is None:
        return {k: None for k in probs}
    return {k: row[k] for k in probs}


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on `keys` with NULL equal to NULL, keeping one copy of each key column."""
    if not keys:
        raise ValueError("null_safe_join needs at least one key")
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys])
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def summarize(
    df: DataFrame,
    variables: Sequence[str],
    groups: Sequence[str] = (),
    probs: Mapping[str, float] | None = None,
    variable_col: str = "variable",
) -> DataFrame:
    """Per group and variable: n (non-NULL), n_missing, n_zero, mean, std (sample), min,
    chosen quantiles, max. One unpivot, one aggregation, one distributed quantile pass."""
    probs = dict(probs or {"p25": 0.25, "p50": 0.5, "p75": 0.75})
    long = df.select(
        *groups,
        F.explode(
            F.array(*[F.struct(F.lit(v).alias(variable_col), F.col(v).cast("double").alias("_x")) for v in variables])
        ).alias("_kv"),
    ).select(*groups, f"_kv.{variable_col}", "_kv._x")
    keys = [*groups, variable_col]
    moments = long.groupBy(*keys).agg(
        F.count("_x").alias("n"),
        F.count_if(F.col("_x").isNull()).alias("n_missing"),
        F.count_if(F.col("_x") == 0).alias("n_zero"),
        F.avg("_x").alias("mean"),
        F.stddev_samp("_x").alias("std"),
        F.min("_x").alias("min"),
        F.max("_x").alias("max"),
    )
    quant = exact_quantiles(long, "_x", probs, keys)
    return null_safe_join(moments, quant, keys, "left")


def histogram(df: DataFrame, value: str, bins: int = 40) -> DataFrame:
    """Equal-width bin counts over [min, max]; the last bin is closed; empty bins kept.
    A constant column uses [min - 0.5, max + 0.5]."""
    v = df.select(F.col(value).cast("double").alias("_x")).where(F.col("_x").isNotNull())
    row = v.agg(F.min("_x"), F.max("_x")).first()
    spark = df.sparkSession
    if row is None or row[0] is None:
        lo, hi = 0.0, 0.0
    else:
        lo, hi = float(row[0]), float(row[1])
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins
    b = F.least(F.floor((F.col("_x") - F.lit(lo)) / F.lit(width)).cast("int") + 1, F.lit(bins))
    counts = v.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    spine = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return (
        spine.join(counts, "bin", "left")
        .select(
            "bin",
            (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("lo"),
            F.when(F.col("bin") == bins, F.lit(hi)).otherwise(F.lit(lo) + F.col("bin") * F.lit(width)).alias("hi"),
            F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        )
    )


def population_zscores(df: DataFrame, cols: Mapping[str, str]) -> DataFrame:
    """Add z = (x - mean) / population std over the whole table for each col -> output name.
    NULL where x is NULL or the deviation is 0. The statistics are one small aggregate."""
    stats = df.agg(
        *[F.avg(c).alias(f"m_{c}") for c in cols], *[F.stddev_pop(c).alias(f"s_{c}") for c in cols]
    ).first()
    out = df
    for c, name in cols.items():
        mean, std = stats[f"m_{c}"], stats[f"s_{c}"]
        if mean is None or std is None or std == 0:
            out = out.withColumn(name, F.lit(None).cast("double"))
        else:
            out = out.withColumn(name, (F.col(c) - F.lit(mean)) / F.lit(std))
    return out


def winsorize(df: DataFrame, value: str, out: str, p: float = 0.01, where: Column | None = None) -> DataFrame:
    """Clip `value` to its interpolated p and 1-p quantiles (computed over rows matching
    `where`); NULL stays NULL."""
    basis = df if where is None else df.where(where)
    q = scalar_quantiles(basis, value, {"lo": p, "hi": 1 - p})
    if q["lo"] is None:
        return df.withColumn(out, F.col(value).cast("double"))
    x = F.col(value)
    return df.withColumn(out, F.when(x.isNotNull(), F.least(F.greatest(x, F.lit(q["lo"])), F.lit(q["hi"]))))
