"""Row numbers that are unique, and joins on keys that may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattpanel.sources.store import materialize

#: A key with more rows than this, and than one in MOST_HOT of all rows, is split.
LEAST_HOT = 1000
MOST_HOT = 50_000


def numbered_rows(rows: DataFrame, id_col: str, number: str = "row") -> DataFrame:
    """The rows with a unique long `number`: the id itself where no id is null or occurs twice, else new
    numbers, for which the rows are stored once."""
    count = rows.select(F.col(id_col).cast("long").alias("id")).groupBy("id").count()
    if count.where("id is null or count > 1").isEmpty():
        return rows.withColumn(number, F.col(id_col).cast("long"))
    return materialize(rows.withColumn(number, F.monotonically_increasing_id()), "numbered")


def join_hot(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner join of a stored `left` with a `right` that has one row for each key at most.

    Hot keys of `left` are dealt to several tasks, each with a copy of the right row. Fewer than MOST_HOT
    keys can be hot, so their table is small enough to broadcast."""
    least = max(LEAST_HOT, left.count() // MOST_HOT)
    hot = left.groupBy(key).count().where(F.col("count") > least).select(key, F.ceil(F.col("count") / least).cast("int").alias("_parts"))
    hot = F.broadcast(materialize(hot, "hot-keys"))
    part = F.when(F.col("_parts").isNull(), 0).otherwise(F.floor(F.rand(0) * F.col("_parts"))).cast("int")
    dealt = left.join(hot, key, "left").withColumn("_part", part).drop("_parts")
    copies = F.explode(F.sequence(F.lit(0), F.coalesce("_parts", F.lit(1)) - 1)).alias("_part")
    return dealt.join(right.join(hot, key, "left").select(*right.columns, copies), [key, "_part"]).drop("_part")
