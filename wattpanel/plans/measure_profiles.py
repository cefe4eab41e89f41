"""Profiles of the operations measures by month, year and whole history, from stored monthly summaries.

A summary holds counts, bounds and a KLL sketch, which merges with others and tells quantiles within a
known error of rank. A month is summarized anew only if its rows have changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattpanel.plans.stage import OPS_STAGE_COLUMNS
from wattpanel.sources.store import TableStore, materialize

MEASURES = ["generation_thousand_mwh", "cost", "consumption_for_eg_btu", "total_consumption_btu"]
QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}
#: Size of a sketch: ranks are off by about 0.2 % of the values, also after merging.
SKETCH_SIZE = 2000
SUMMARIES = "profiles/ops_measure_months"


def month_marks(staged: DataFrame) -> DataFrame:
    """Per month a `mark` that changes with any of its rows, whatever their order."""
    row = F.xxhash64(*[F.struct(c) for c in OPS_STAGE_COLUMNS])
    mark = F.concat_ws(":", F.count("*"), F.sum(row.cast("decimal(38,0)")), F.bit_xor(row))
    return staged.groupBy("month_date").agg(mark.alias("mark"))


def summarize_months(staged: DataFrame) -> DataFrame:
    """Per month and measure the non-NULL values' number, bounds and sketch, and the number of NULLs."""
    values = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("x")) for m in MEASURES]))
    return staged.select("month_date", values.alias("v")).select("month_date", "v.*").groupBy("month_date", "measure").agg(
        F.count("x").alias("n"), F.count_if(F.col("x").isNull()).alias("n_missing"), F.min("x").alias("min_value"), F.max("x").alias("max_value"),
        F.expr(f"kll_sketch_agg_double(x, {SKETCH_SIZE})").alias("sketch"))


def refresh_summaries(store: TableStore, staged: DataFrame) -> tuple[DataFrame, int]:
    """Summarize the months that differ from what is stored; the summaries of all staged months, and how many were new."""
    marks = materialize(month_marks(staged), "month-marks")
    stored = store.read(SUMMARIES)
    changed = marks if stored is None else marks.join(stored.select("month_date", "mark").distinct(), ["month_date", "mark"], "left_anti")
    changed = materialize(changed, "changed-months")
    count = changed.count()
    if count:
        rows = summarize_months(staged.join(F.broadcast(changed.select("month_date")), "month_date", "left_semi"))
        store.write_slices(rows.join(changed, "month_date"), SUMMARIES, F.date_format("month_date", "yyyy-MM"))
        stored = store.read(SUMMARIES)
    if stored is None:
        return summarize_months(staged), 0
    return stored.join(marks, ["month_date", "mark"], "left_semi"), count


def measure_profiles(summaries: DataFrame) -> DataFrame:
    """One row per measure and month, year and whole history; quantiles are NULL without values."""
    spans = F.explode(F.array(
        F.struct(F.lit("month").alias("span"), F.col("month_date").alias("start")),
        F.struct(F.lit("year").alias("span"), F.trunc("month_date", "year").alias("start")),
        F.struct(F.lit("all").alias("span"), F.lit(None).cast("date").alias("start"))))
    merged = summaries.select("*", spans.alias("_span")).select("*", "_span.*").groupBy("measure", "span", "start").agg(
        F.min("month_date").alias("first"), F.sum("n").alias("n"), F.sum("n_missing").alias("n_missing"),
        F.min("min_value").alias("min_value"), F.max("max_value").alias("max_value"),
        F.expr("kll_merge_agg_double(sketch) filter (where n > 0)").alias("sketch"))
    found = [F.expr(f"if(n > 0, kll_sketch_get_quantile_double(sketch, {q}D), null)").alias(name) for name, q in QUANTILES.items()]
    return merged.select("measure", "span", F.coalesce("start", "first").alias("span_start"), "n", "n_missing", "min_value", "max_value", *found)
