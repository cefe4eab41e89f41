"""Stage -> mart: dimensions with stable surrogate keys, facts keyed by them, and the
state-by-month analysis panel.

Dimensions are bounded by their domain (two-letter states, calendar months, a handful of
sectors and fuels), so they are broadcast into the fact joins; facts are never broadcast.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattpanel.functions.classify import FUEL_DIMENSION
from wattpanel.functions.text import clean_code, year_month_text
from wattpanel.operators.merge import assign_surrogate_keys, upsert
from wattpanel.plans.stage import CONTROLS_KEY, GROUPS

# Built-in retail sector labels, used when the source gives none.
SECTOR_LABELS = {
    "RES": "Residential",
    "COM": "Commercial",
    "IND": "Industrial",
    "TRA": "Transportation",
    "OTH": "Other",
}


def dim_state(stages: list[DataFrame], stored: DataFrame | None = None) -> DataFrame:
    """State codes of all staged tables, insert-only: stored codes keep their keys, new
    codes get keys above the stored maximum; the name is never filled."""
    codes = reduce(
        lambda a, b: a.unionByName(b),
        [s.select(clean_code("state_code").alias("state_code")) for s in stages],
    ).where(F.col("state_code").isNotNull()).distinct()
    keys = assign_surrogate_keys(stored, codes, "state_code", "state_sk")
    if stored is None:
        return keys.withColumn("state_name", F.lit(None).cast("string"))
    return keys.join(stored.select("state_code", "state_name"), "state_code", "left").select(
        "state_sk", "state_code", "state_name"
    )


def month_bounds(tables: list[DataFrame]) -> DataFrame:
    """Earliest and latest month_date across tables (one row, NULLs when all are empty)."""
    months = reduce(lambda a, b: a.unionByName(b), [t.select("month_date") for t in tables])
    return months.agg(F.min("month_date").alias("lo"), F.max("month_date").alias("hi"))


def month_spine(bounds: DataFrame) -> DataFrame:
    """Every first-of-month from lo to hi inclusive; no rows when a bound is NULL."""
    return bounds.where(F.col("lo").isNotNull() & F.col("hi").isNotNull()).select(
        F.explode(
            F.sequence(F.trunc("lo", "month"), F.trunc("hi", "month"), F.expr("interval 1 month"))
        ).alias("month_date")
    )


def dim_month(tables: list[DataFrame], stored: DataFrame | None = None) -> DataFrame:
    """Gap-free month dimension spanning the tables; stored months keep their keys."""
    spine = month_spine(month_bounds(tables))
    keys = assign_surrogate_keys(stored, spine, "month_date", "month_sk")
    return keys.select(
        "month_sk", "month_date",
        F.year("month_date").cast("smallint").alias("year"),
        F.month("month_date").cast("smallint").alias("month"),
        year_month_text("month_date").alias("ym"),
    )


def dim_retail_sector(staged_retail: DataFrame, raw_retail: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Sector codes of staged retail, named from the raw source (greatest name), else the
    built-in label, else the stored name; a stored name is only replaced by a non-NULL one."""
    codes = staged_retail.select(clean_code("sector_code").alias("sector_code")).where(
        F.col("sector_code").isNotNull()
    ).distinct()
    names = raw_retail.select(clean_code("sectorid").alias("sector_code"), "sectorname").where(
        F.col("sector_code").isNotNull()
    ).groupBy("sector_code").agg(F.max("sectorname").alias("_raw_name"))
    label = F.lit(None).cast("string")
    for code, text in SECTOR_LABELS.items():
        label = F.when(F.col("sector_code") == code, F.lit(text)).otherwise(label)
    batch = codes.join(names, "sector_code", "left").select(
        "sector_code", F.coalesce(F.col("_raw_name"), label).alias("sector_name")
    )
    keys = assign_surrogate_keys(stored, batch, "sector_code", "sector_sk")
    named = keys.join(batch, "sector_code", "left")
    if stored is not None:
        named = named.join(
            stored.select("sector_code", F.col("sector_name").alias("_stored_name")), "sector_code", "left"
        ).withColumn("sector_name", F.coalesce("sector_name", "_stored_name"))
    return named.select("sector_sk", "sector_code", "sector_name")


def dim_fuel(spark, stored: DataFrame | None = None) -> DataFrame:
    """The five analysis fuel rows; names and groups are refreshed, keys kept."""
    rows = spark.createDataFrame(FUEL_DIMENSION, "fuel_code string, fuel_name string, fuel_group string")
    keys = assign_surrogate_keys(stored, rows, "fuel_code", "fuel_sk")
    return keys.join(rows, "fuel_code").select("fuel_sk", "fuel_code", "fuel_name", "fuel_group")


def _b(dim: DataFrame) -> DataFrame:
    # Dimensions are bounded by their domain; broadcasting them keeps facts unshuffled.
    return F.broadcast(dim)


def fact_retail_price(staged_retail: DataFrame, states: DataFrame, months: DataFrame, sectors: DataFrame,
                      stored: DataFrame | None = None) -> DataFrame:
    """Retail measures keyed by surrogate keys; rows without all three dimension matches vanish."""
    batch = (
        staged_retail.join(_b(states.select("state_sk", "state_code")), "state_code")
        .join(_b(months.select("month_sk", "month_date")), "month_date")
        .join(_b(sectors.select("sector_sk", "sector_code")), "sector_code")
        .select("state_sk", "month_sk", "sector_sk", "customers", "price_cents_kwh", "revenue_musd", "sales_mkwh")
    )
    return upsert(stored, batch, ["state_sk", "month_sk", "sector_sk"])


EXPOSURE_MEASURES = ["dc_count", "total_mw", "total_sqft", "avg_mw", "mw_per_100k_sqft"]


def fact_dc_state(exposure: DataFrame, states: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """State exposure keyed by the state surrogate key; states no longer exposed stay."""
    batch = exposure.join(_b(states.select("state_sk", "state_code")), "state_code").select(
        "state_sk", *EXPOSURE_MEASURES
    )
    return upsert(stored, batch, ["state_sk"])


def fact_ops_fuel(controls: DataFrame, states: DataFrame, months: DataFrame, fuels: DataFrame,
                  stored: DataFrame | None = None) -> DataFrame:
    """Five generation rows per state-month (TOTAL and the four groups); the cost proxy
    only on TOTAL. One unpivot instead of five scans."""
    keyed = controls.join(_b(states.select("state_sk", "state_code")), "state_code").join(
        _b(months.select("month_sk", "month_date")), "month_date"
    )
    codes = ["TOTAL"] + [g.upper() if g != "renew" else "RENEW" for g in GROUPS]
    cols = ["generation_mwh_total"] + [f"generation_mwh_{g}" for g in GROUPS]
    wide = keyed.select("state_sk", "month_sk", "fuel_cost_proxy", *[F.col(c).alias(code) for c, code in zip(cols, codes)])
    long = wide.unpivot(["state_sk", "month_sk", "fuel_cost_proxy"], codes, "fuel_code", "generation_mwh")
    batch = long.join(_b(fuels.select("fuel_sk", "fuel_code")), "fuel_code").select(
        "state_sk", "month_sk", "fuel_sk", "generation_mwh",
        F.when(F.col("fuel_code") == "TOTAL", F.col("fuel_cost_proxy")).alias("fuel_cost_proxy"),
    )
    return upsert(stored, batch, ["state_sk", "month_sk", "fuel_sk"])


PANEL_COLUMNS = [
    "state_code", "month_date", "ym", "res_price_cents_kwh", "res_sales_mkwh", "res_customers",
    "dc_count", "total_mw", "total_sqft", "avg_mw", "mw_per_100k_sqft", "generation_mwh_total",
    "share_coal", "share_gas", "share_nuclear", "share_renew", "fuel_cost_proxy", "dc_mw_per_res_mkwh",
]


def analysis_panel(states: DataFrame, months: DataFrame, sectors: DataFrame, retail_fact: DataFrame,
                   dc_fact: DataFrame, controls: DataFrame, sector: str = "RES") -> DataFrame:
    """Per state-month: residential outcome, exposure and generation controls.

    The state x month grid keeps only cells with a residential retail row, so it is
    planned directly from that fact row joined to both dimensions: no grid is built."""
    res_sk = sectors.where(F.col("sector_code") == sector).select("sector_sk")
    res = retail_fact.join(_b(res_sk), "sector_sk").select(
        "state_sk", "month_sk",
        F.col("price_cents_kwh").alias("res_price_cents_kwh"),
        F.col("sales_mkwh").alias("res_sales_mkwh"),
        F.col("customers").alias("res_customers"),
    )
    cells = res.join(_b(states.select("state_sk", "state_code")), "state_sk").join(
        _b(months.select("month_sk", "month_date", "ym")), "month_sk"
    )
    panel = cells.join(dc_fact, "state_sk", "left").join(controls, CONTROLS_KEY, "left")
    ratio = F.try_divide(F.coalesce(F.col("total_mw"), F.lit(0.0)), F.nullif(F.col("res_sales_mkwh"), F.lit(0.0)))
    return panel.withColumn("dc_mw_per_res_mkwh", ratio).select(*PANEL_COLUMNS)


def with_natural_keys(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Swap surrogate keys back for natural keys, for display and checks."""
    out = fact
    for sk, (dim, code) in dims.items():
        out = out.join(_b(dim.select(sk, code)), sk).drop(sk)
    return out
