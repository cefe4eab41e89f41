"""Residual diagnostics: histogram, normal QQ points, monthly means, ACF, lag-1 correlation."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from wattpanel.operators.stats import histogram, scalar_quantiles, with_global_index


def normal_quantile(col):
    """Standard normal quantile (Arrow-batched pandas UDF; Spark SQL has no inverse normal CDF).
    The function is a closure, so it ships to Python workers by value."""

    def quantiles(p: pd.Series) -> pd.Series:
        from statistics import NormalDist

        inv = NormalDist().inv_cdf
        return p.map(lambda v: inv(v) if v is not None and 0.0 < v < 1.0 else float("nan"))

    return pandas_udf(quantiles, "double")(col)


def residual_histogram(resid: DataFrame, bins: int = 40) -> DataFrame:
    return histogram(resid, "resid", bins)


def qq_points(resid: DataFrame) -> DataFrame:
    """Ordered residuals against normal quantiles at Filliben's plotting positions, with
    the least-squares line of ordered on theoretical."""
    v = resid.select(F.col("resid").alias("ordered")).where(F.col("ordered").isNotNull())
    n = v.count()
    if n == 0:
        return v.select(F.lit(0).cast("long").alias("i"), F.lit(None).cast("double").alias("theoretical"),
                        "ordered", F.lit(None).cast("double").alias("slope"), F.lit(None).cast("double").alias("intercept")).limit(0)
    indexed = with_global_index(v, ["ordered"], "_pos").withColumn("i", F.col("_pos") + 1)
    mn = 0.5 ** (1.0 / n)
    m = (
        F.when(F.col("i") == n, F.lit(mn))
        .when(F.col("i") == 1, F.lit(1.0 - mn))
        .otherwise((F.col("i") - 0.3175) / F.lit(n + 0.365))
    )
    pts = indexed.withColumn("theoretical", normal_quantile(m)).select("i", "theoretical", "ordered")
    line = pts.agg(F.regr_slope("ordered", "theoretical").alias("s"), F.regr_intercept("ordered", "theoretical").alias("b")).first()
    return pts.select("i", "theoretical", "ordered", F.lit(line["s"]).alias("slope"), F.lit(line["b"]).alias("intercept"))


def mean_by_period(resid: DataFrame, time: str = "month_date") -> DataFrame:
    return resid.groupBy(time).agg(F.avg("resid").alias("mean_resid"), F.count(F.lit(1)).alias("n")).orderBy(time)


def acf(series: DataFrame, time: str, value: str, max_lag: int = 24, min_var: float = 1e-20) -> DataFrame:
    """Autocorrelation of a per-period series by position (gaps not filled) at lags
    1..min(max_lag, n-1); NULL everywhere when the variance is negligible. The series has
    one row per period, a small bounded dimension, so it is numbered in one window."""
    x = series.select(time, F.col(value).alias("x")).where(F.col("x").isNotNull())
    x = x.withColumn("pos", F.row_number().over(Window.orderBy(time)))
    st = x.agg(F.count(F.lit(1)).alias("n"), F.avg("x").alias("m")).first()
    n = st["n"]
    if n < 3:
        return x.select(F.lit(0).alias("lag"), F.lit(0.0).alias("acf")).limit(0)
    mean = st["m"]
    c = x.select("pos", (F.col("x") - F.lit(mean)).alias("c"))
    denom = c.agg(F.sum(F.col("c") * F.col("c"))).first()[0]
    L = min(max_lag, n - 1)
    spark = series.sparkSession
    lags = spark.range(1, L + 1).select(F.col("id").cast("int").alias("lag"))
    if denom is None or denom < min_var:
        return lags.select("lag", F.lit(None).cast("double").alias("acf"))
    lagged = c.select(
        "pos", "c", F.explode(F.when(F.col("pos") > 1, F.sequence(F.lit(1), F.least(F.col("pos") - 1, F.lit(L))))).alias("lag")
    )
    pairs = lagged.alias("a").join(
        c.select(F.col("pos").alias("_bpos"), F.col("c").alias("_bc")), F.col("_bpos") == F.col("pos") - F.col("lag")
    )
    sums = pairs.groupBy("lag").agg(F.sum(F.col("c") * F.col("_bc")).alias("num"))
    return lags.join(sums, "lag", "left").select(
        "lag", (F.coalesce(F.col("num"), F.lit(0.0)) / F.lit(denom)).alias("acf")
    ).orderBy("lag")


def residual_summary(resid: DataFrame, entity: str = "state_code", time: str = "month_date", min_pairs: int = 3) -> DataFrame:
    """Residual mean and sample std; per entity the Pearson correlation of each residual
    with the previous row's (month gaps bridged), for entities with enough pairs and
    non-zero variance; the mean, median and count of those correlations."""
    lag = F.lag("resid").over(Window.partitionBy(entity).orderBy(time))
    pairs = resid.withColumn("_lag", lag).where(F.col("resid").isNotNull() & F.col("_lag").isNotNull())
    per = pairs.groupBy(entity).agg(
        F.count(F.lit(1)).alias("_k"),
        F.try_divide(F.covar_samp("resid", "_lag"), F.stddev_samp("resid") * F.stddev_samp("_lag")).alias("_r"),
    ).where((F.col("_k") >= min_pairs) & F.col("_r").isNotNull() & ~F.isnan("_r"))
    corr = per.agg(F.avg("_r").alias("m"), F.count(F.lit(1)).alias("c")).first()
    median = scalar_quantiles(per, "_r", {"med": 0.5})["med"] if corr["c"] else None
    overall = resid.agg(F.avg("resid").alias("resid_mean"), F.stddev_samp("resid").alias("resid_std"))
    return overall.select(
        "resid_mean", "resid_std", F.lit(corr["m"]).cast("double").alias("lag1_mean"),
        F.lit(median).cast("double").alias("lag1_median"), F.lit(corr["c"]).cast("long").alias("n_states_with_lag1_corr"),
    )
