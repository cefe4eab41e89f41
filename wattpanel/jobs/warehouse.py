"""Warehouse jobs: raw ingests, staged tables, controls, dimensions, facts and the panel."""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattpanel.functions.text import trimmed

from wattpanel.operators.quality import check_required_columns
from wattpanel.plans import audit, history, increments, ingest, mart, measure_profiles, openings, stage, vintages
from wattpanel.plans.warehouse import STORED_TABLES, Warehouse
from wattpanel.sources.landing import read_landed, read_snapshot
from wattpanel.sources.store import RunFolder, TableStore, landing_store, store_root, stored_snapshots


def build(spark: SparkSession, landing: str) -> Warehouse:
    """A clean-rebuild warehouse over the landing folder (every stage starts empty)."""
    return Warehouse(spark, landing)


def stored_layer(spark: SparkSession, landing: str, layer: str, name: str, mode: str = "overwrite") -> DataFrame:
    """One layer worked out on the landing folder's stored tables, merged into its own, and stored."""
    store = landing_store(spark, "tables", landing)
    return store.write(getattr(Warehouse(spark, landing, store=store), layer), STORED_TABLES.get(name, name), mode=mode)


# ---------------------------------------------------------------- raw

def ingest_retail_pages(spark: SparkSession, landing: str, parse: bool = True) -> DataFrame:
    """Raw retail sales from the landed API pages (all states, 2022-01 to 2025-06), stored.

    Parsed records are kept in the run folder, beside a list of the pages that gave none. With
    `parse=False` the latest kept records are used instead of the pages. Without any record the stored
    table stays as it is."""
    store = landing_store(spark, "tables", landing)
    if parse:
        run, pages = RunFolder(spark, store.root), read_landed(spark, landing, "retail_pages")
        present = ingest.retail_field_presence(pages).first().asDict()
        check_required_columns([c for c, found in present.items() if found is not False], ingest.RETAIL_REQUIRED, "retail_pages")
        run.report(audit.rejected_retail_pages(pages).drop("body"), "rejected_retail_pages")
        run.snapshot(ingest.retail_records(pages).drop("_r"), "retail_records")
        records = spark.read.parquet(f"{run.path}/snapshots/retail_records")
    else:
        records = read_snapshot(spark, stored_snapshots(spark, store.root, "retail_records"))
    return store.write(ingest.latest_retail_records(records), "raw/retail_sales", "truncate").select(*ingest.RAW_RETAIL_OUTPUT)


def ingest_ops_records(spark: SparkSession, landing: str) -> DataFrame:
    """Raw operations records: last delivery per source key, coerced and hashed, stored."""
    check_required_columns(read_landed(spark, landing, "ops_records").columns, ingest.OPS_REQUIRED, "ops_records")
    return stored_layer(spark, landing, "raw_ops", "raw/power_ops", "truncate").select(*ingest.RAW_OPS_OUTPUT)


def ingest_facility_sheet(spark: SparkSession, landing: str) -> DataFrame:
    """Raw facilities: last export line per facility id, conformed to the raw schema, stored."""
    return stored_layer(spark, landing, "raw_facilities", "raw/facilities", "truncate").select(*ingest.RAW_FACILITY_OUTPUT)


# ---------------------------------------------------------------- stage

def stage_retail(spark: SparkSession, landing: str) -> DataFrame:
    """Staged retail sales per state, month and sector, upserted into the stored ones."""
    return stored_layer(spark, landing, "stage_retail", "stage_retail").select(*stage.RETAIL_STAGE_COLUMNS)


def stage_ops_fuel(spark: SparkSession, landing: str) -> DataFrame:
    """Staged operations per state, month, sector and fuel code, upserted into the stored ones."""
    return stored_layer(spark, landing, "stage_ops", "stage_ops_fuel").select(*stage.OPS_STAGE_COLUMNS)


def fuel_group_map(spark: SparkSession, landing: str) -> DataFrame:
    """Fuel group of every delivered fuel code and name."""
    return stage.fuel_group_map(build(spark, landing).ops_records)


def best_fuel_row(spark: SparkSession, landing: str) -> DataFrame:
    """The largest sector-1 row per state, month and fuel group."""
    return build(spark, landing).best_fuel


def state_month_controls(spark: SparkSession, landing: str) -> DataFrame:
    """Generation mix, fuel shares and fuel-cost proxy per state-month."""
    return stored_layer(spark, landing, "controls", "state_month_controls").select(*stage.CONTROLS_COLUMNS)


def fuel_cost_zscores(spark: SparkSession, landing: str) -> DataFrame:
    """Chosen coal and gas costs standardised over the whole controls table."""
    return stage.fuel_cost_zscores(build(spark, landing).generation_mix)


def stage_facilities_reported(spark: SparkSession, landing: str) -> DataFrame:
    """Operating facilities reporting capacity, merged into the stored facility stage."""
    cols = [
        "facility_id", "name", "state_code", "county", "city", "status", "sizerank", "sizerank_numeric",
        "lat", "long", "facility_size_sqft", "mw_reported", "mw_imputed", "mw_final", "mw_source",
    ]
    return stored_layer(spark, landing, "facilities_reported", "stage_facilities_reported").select(*cols)


def state_exposure(spark: SparkSession, landing: str) -> DataFrame:
    """Data-center exposure per state from reported facilities."""
    return stored_layer(spark, landing, "exposure", "state_exposure").select(*stage.EXPOSURE_COLUMNS)


# ---------------------------------------------------------------- mart

def dim_state(spark: SparkSession, landing: str) -> DataFrame:
    """States of all staged tables; stored ones keep their surrogate keys."""
    return stored_layer(spark, landing, "dim_state", "dim_state")


def dim_month(spark: SparkSession, landing: str) -> DataFrame:
    """Every month between the first and last staged one; stored ones keep their surrogate keys."""
    return stored_layer(spark, landing, "dim_month", "dim_month")


def dim_retail_sector(spark: SparkSession, landing: str) -> DataFrame:
    return build(spark, landing).dim_retail_sector


def dim_fuel(spark: SparkSession, landing: str) -> DataFrame:
    return build(spark, landing).dim_fuel


def fact_retail_price(spark: SparkSession, landing: str) -> DataFrame:
    """Retail price fact shown by natural keys (stored by surrogate keys)."""
    return build(spark, landing).retail_fact_by_code().select(
        "state_code", "month_date", "sector_code", "customers", "price_cents_kwh", "revenue_musd", "sales_mkwh"
    )


def fact_dc_state(spark: SparkSession, landing: str) -> DataFrame:
    """Exposure fact shown by state code (stored by state_sk)."""
    return build(spark, landing).dc_fact_by_code().select("state_code", *mart.EXPOSURE_MEASURES)


def fact_ops_fuel(spark: SparkSession, landing: str) -> DataFrame:
    """Generation fact, five fuel rows per state-month, shown by natural keys."""
    return build(spark, landing).ops_fact_by_code().select(
        "state_code", "month_date", "fuel_code", "generation_mwh", "fuel_cost_proxy"
    )


def analysis_panel(spark: SparkSession, landing: str) -> DataFrame:
    """Flagship: residential price, exposure and generation controls per state-month, stored and snapshotted."""
    panel = stored_layer(spark, landing, "panel", "analysis_panel")
    RunFolder(spark, landing_store(spark, "tables", landing).root).snapshot(panel, "analysis_panel")
    return panel


def month_spine(spark: SparkSession, landing: str) -> DataFrame:
    """Every month between the earliest and latest valid raw retail period."""
    raw = build(spark, landing).raw_retail
    months = raw.where(trimmed("period").rlike(r"^[0-9]{4}-[0-9]{2}\z")).select(
        F.try_to_date(F.concat(trimmed("period"), F.lit("-01")), "yyyy-MM-dd").alias("month_date")
    )
    return mart.month_spine(months.agg(F.min("month_date").alias("lo"), F.max("month_date").alias("hi")))


def time_bounds(spark: SparkSession, landing: str) -> DataFrame:
    """Earliest and latest month of staged retail, controls, and both together."""
    w = build(spark, landing)
    retail = w.stage_retail.select("month_date")
    controls = w.controls.select("month_date")
    tagged = (
        retail.withColumn("source", F.lit("retail"))
        .unionByName(controls.withColumn("source", F.lit("controls")))
    )
    both = tagged.withColumn("source", F.lit("all"))
    per = tagged.unionByName(both).groupBy("source").agg(
        F.min("month_date").alias("min_month"), F.max("month_date").alias("max_month")
    )
    sources = spark.createDataFrame([("retail",), ("controls",), ("all",)], "source string")
    return sources.join(per, "source", "left").select(
        "source", "min_month", "max_month",
        (F.months_between("max_month", "min_month").cast("int") + 1).alias("n_months"),
    )


def warehouse_refresh(spark: SparkSession, landing: str) -> DataFrame:
    """Run the whole warehouse into the store, gated and published together, and return
    the stored panel's headline columns."""
    store = landing_store(spark, "warehouse", landing)
    w = Warehouse(spark, landing, store=store)
    panel = w.refresh(RunFolder(spark, store.root))
    return panel.select("state_code", "month_date", "res_price_cents_kwh", "dc_mw_per_res_mkwh", "fuel_cost_proxy")


def time_varying_exposure(spark: SparkSession, landing: str) -> DataFrame:
    """Exposure per state and month from the facilities that had started operating by then."""
    w = build(spark, landing)
    starts = openings.facility_starts(read_landed(spark, landing, "facility_milestones"))
    return openings.open_capacity(w.panel, openings.running_facilities(w.facility_sheet), starts)


def panel_vintage_changes(spark: SparkSession, landing: str, as_of: datetime = datetime(2025, 8, 15, tzinfo=timezone.utc)) -> DataFrame:
    """How revisions and late deliveries since a date changed the panel."""
    w = build(spark, landing)
    return vintages.panel_changes(w.as_known_on(as_of).panel, w.panel)


def incremental_refresh(spark: SparkSession, landing: str, as_of: datetime = datetime(2025, 8, 15, tzinfo=timezone.utc)) -> DataFrame:
    """Store the warehouse as it was known on a date, merge all later deliveries into it, and return the
    panel with flags for what they changed."""
    stored = increments.IncrementalWarehouse(TableStore(spark, f"{store_root(spark).rstrip('/')}/incremental-{uuid.uuid4().hex[:10]}"))
    now = build(spark, landing)
    stored.refresh(now.as_known_on(as_of))
    earlier = {name: stored.table(name) for name in ("stage_retail", increments.BEST_FUEL, "state_exposure")}
    stored.refresh(now)
    return increments.refreshed_panel(stored, earlier).select(
        "state_code", "month_date", "res_price_cents_kwh", "res_sales_mkwh", "dc_count", "total_mw", "generation_mwh_total",
        "fuel_cost_proxy", "dc_mw_per_res_mkwh", "retail_changed", "controls_changed", "exposure_changed")


def ops_version_history(spark: SparkSession, landing: str) -> DataFrame:
    """Every version of each staged operations figure with the time it was valid, stored."""
    rows = history.ops_version_history(read_landed(spark, landing, "ops_records"), read_landed(spark, landing, "ops_pages"))
    return landing_store(spark, "tables", landing).write(rows, "stage/ops_version_history")


def measure_profile_history(spark: SparkSession, landing: str) -> DataFrame:
    """Operations measures by month, year and whole history; a later call summarizes only changed months."""
    summaries, _ = measure_profiles.refresh_summaries(landing_store(spark, "tables", landing), build(spark, landing).stage_ops)
    return measure_profiles.measure_profiles(summaries)
