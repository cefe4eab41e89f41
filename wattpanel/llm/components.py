"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattpanel.sources.store import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Every linked node `a` with `root`, the least node of its component; roots themselves are left out.

    `links` has columns `a` and `b` of one orderable type. Each round hangs a node's neighbours on the
    least of them, first the larger ones and then the smaller ones, until the links form stars. A
    round is written to the checkpoint folder, so a lost executor costs one round at most."""
    stars = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "links")
    state = None
    while True:
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        large = large.distinct()
        least = large.groupBy("a").agg(F.min("b").alias("root"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("b", "root"), F.struct(F.col("a").alias("b"), "root"))).alias("x"))
        stars = materialize(small.select(F.col("x.b").alias("a"), F.col("x.root").alias("b")).where("a != b").distinct(), "links")
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return stars.withColumnRenamed("b", "root")
        state = now
