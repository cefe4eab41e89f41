"""When data centers opened, and the capacity that was running in each month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattpanel.functions.coerce import strict_number
from wattpanel.functions.text import is_two_letter_code, trimmed
from wattpanel.operators.dedupe import keep_last
from wattpanel.plans.ingest import FACILITY_LINEAGE, snake_case_columns


def _facility_key() -> Column:
    return F.lower(trimmed("facility_id")).alias("facility_key")


def facility_starts(milestones: DataFrame) -> DataFrame:
    """The day each facility started operating, as the log noted it last: `facility_key`, `start_date`."""
    started = milestones.where((F.lower(trimmed("status")) == "operating") & F.col("status_date").isNotNull())
    last = keep_last(started.select(_facility_key(), "status_date", "recorded_at", "milestone_id"), ["facility_key"], ["recorded_at", "milestone_id"])
    return last.select("facility_key", F.col("status_date").alias("start_date"))


def _last_lines(sheet: DataFrame) -> DataFrame:
    """The last export line of each facility, if it names a state: `facility_key`, `state_code`, `status`, `mw_high`."""
    lines = snake_case_columns(sheet).select(_facility_key(), "status", "state", "mw_high", *FACILITY_LINEAGE)
    last = keep_last(lines, ["facility_key"], FACILITY_LINEAGE).where(is_two_letter_code("state"))
    return last.select("facility_key", F.upper(trimmed("state")).alias("state_code"), "status", "mw_high")


def running_facilities(sheet: DataFrame) -> DataFrame:
    """Facilities whose last export line says that they operate in a state and with what capacity:
    `facility_key`, `state_code`, `mw`."""
    kept = _last_lines(sheet).where(F.lower(trimmed("status")) == "operating")
    return kept.select("facility_key", "state_code", strict_number("mw_high").alias("mw")).where("mw >= 0")


def state_starts(sheet: DataFrame, starts: DataFrame) -> DataFrame:
    """The day each state's first data center started: `state_code`, `start_date`."""
    return _last_lines(sheet).join(starts, "facility_key").groupBy("state_code").agg(F.min("start_date").alias("start_date"))


def open_capacity(panel: DataFrame, facilities: DataFrame, starts: DataFrame) -> DataFrame:
    """Per panel row the facilities that had started by that month, their capacity, and that capacity per
    million kWh of residential sales (NULL without sales). `n_undated` counts the state's facilities
    without a known start; they count in no month.

    Capacity is summed per state and month first and then month after month, so it never falls."""
    dated = facilities.join(starts, "facility_key", "left").withColumn("month_date", F.trunc("start_date", "month"))
    undated = dated.where("month_date is null").groupBy("state_code").agg(F.count(F.lit(1)).alias("n_undated"))
    opened = dated.where("month_date is not null").select("state_code", "month_date", F.lit(1).alias("n"), "mw")
    months = panel.select("state_code", "month_date", F.lit(0).alias("n"), F.lit(0.0).alias("mw"))
    monthly = opened.unionByName(months).groupBy("state_code", "month_date").agg(F.sum("n").alias("n"), F.sum("mw").alias("mw"))
    until = Window.partitionBy("state_code").orderBy("month_date").rowsBetween(Window.unboundedPreceding, 0)
    running = monthly.select("state_code", "month_date", F.sum("n").over(until).alias("dc_count_open"), F.sum("mw").over(until).alias("total_mw_open"))
    return panel.select("state_code", "month_date", "res_sales_mkwh").join(running, ["state_code", "month_date"]).join(undated, "state_code", "left").select(
        "state_code", "month_date", "dc_count_open", "total_mw_open",
        F.try_divide("total_mw_open", F.nullif("res_sales_mkwh", F.lit(0.0))).alias("exposure_open"),
        F.coalesce("n_undated", F.lit(0)).cast("long").alias("n_undated"))
