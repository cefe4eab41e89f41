"""Every version of each staged operations figure, with the time in which it was valid."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattpanel.plans.stage import OPS_STAGE_COLUMNS, OPS_STAGE_KEY, keyed_ops_deliveries, ops_figures

HISTORY_COLUMNS = [*OPS_STAGE_KEY, "version", "valid_from", "valid_to", *OPS_STAGE_COLUMNS[len(OPS_STAGE_KEY):]]


def ops_version_history(records: DataFrame, pages: DataFrame) -> DataFrame:
    """One row per staged key and version; a version begins when a delivery changes any figure.

    Of deliveries fetched at the same time the last counts. All windows share one shuffle by key."""
    key = Window.partitionBy(*OPS_STAGE_KEY)
    delivered = key.orderBy("fetched_at", "page_id", "row_no")
    following = F.lead(F.struct("fetched_at")).over(delivered)
    rows = keyed_ops_deliveries(records, pages).withColumn("_next", following)
    rows = rows.where(F.col("_next").isNull() | ~F.col("_next.fetched_at").eqNullSafe(F.col("fetched_at")))
    rows = rows.select(*OPS_STAGE_KEY, F.col("fetched_at").alias("valid_from"), *ops_figures())
    in_time = key.orderBy("valid_from")
    figures = F.struct(*OPS_STAGE_COLUMNS[len(OPS_STAGE_KEY):])
    begun = rows.withColumn("_before", F.lag(figures).over(in_time)).where(~F.col("_before").eqNullSafe(figures))
    return begun.withColumn("version", F.row_number().over(in_time)).withColumn("valid_to", F.lead("valid_from").over(in_time)).select(*HISTORY_COLUMNS)


def as_of(history: DataFrame, moment: datetime) -> DataFrame:
    """The staged table as it was at a moment."""
    at = F.lit(moment).cast("timestamp")
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).select(*OPS_STAGE_COLUMNS)
