"""Raw -> stage: cleaned, keyed tables merged with upserts; fuel controls; facility exposure."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattpanel.functions.classify import fuel_group
from wattpanel.functions.coerce import lenient_number
from wattpanel.functions.text import trimmed, clean_text, first_of_month, is_two_letter_code, is_year_month
from wattpanel.operators.dedupe import keep_largest, keep_last, keep_last_delivery
from wattpanel.operators.merge import merge, upsert
from wattpanel.operators.stats import population_zscores
from wattpanel.plans.ingest import delivered_ops

# ---------------------------------------------------------------- retail

RETAIL_STAGE_KEY = ["state_code", "month_date", "sector_code"]
RETAIL_STAGE_COLUMNS = [
    "state_code", "month_date", "sector_code", "customers", "price_cents_kwh", "revenue_musd", "sales_mkwh",
]


def valid_retail_rows(raw: DataFrame) -> DataFrame:
    """Raw retail rows with a two-letter state, a YYYY-MM period and a sector, keyed."""
    return raw.where(
        is_two_letter_code("stateid") & is_year_month("period") & clean_text("sectorid").isNotNull()
    ).select(
        F.upper(trimmed("stateid")).alias("state_code"),
        first_of_month("period").alias("month_date"),
        F.upper(trimmed("sectorid")).alias("sector_code"),
        F.col("customers"),
        F.col("price").alias("price_cents_kwh"),
        F.col("revenue").alias("revenue_musd"),
        F.col("sales").alias("sales_mkwh"),
        "fetched_at", "page_id", "record_pos",
    ).where(F.col("month_date").isNotNull())


def stage_retail(raw: DataFrame, target: DataFrame | None = None) -> DataFrame:
    """Staged retail: one row per state, month and sector, the last fetched record
    winning, upserted into `target` (revised values replace stored ones)."""
    batch = keep_last(valid_retail_rows(raw), RETAIL_STAGE_KEY, ["fetched_at", "page_id", "record_pos"])
    return upsert(target, batch.select(*RETAIL_STAGE_COLUMNS), RETAIL_STAGE_KEY)


# ---------------------------------------------------------------- operations

OPS_STAGE_KEY = ["state_code", "month_date", "ops_sector_id", "fuel_code"]
OPS_STAGE_COLUMNS = [
    "state_code", "month_date", "ops_sector_id", "fuel_code", "fuel_name",
    "generation_thousand_mwh", "cost", "cost_units", "consumption_for_eg_btu", "total_consumption_btu",
]


def valid_ops_rows(raw: DataFrame) -> DataFrame:
    """Raw operations rows with a two-letter location, a YYYY-MM period and a fuel code, keyed.
    A blank sector id becomes NULL and is kept (reported by the constraint check)."""
    return raw.where(
        is_two_letter_code("location") & is_year_month("period") & clean_text("fueltypeid").isNotNull()
    ).select(
        F.upper(trimmed("location")).alias("state_code"),
        first_of_month("period").alias("month_date"),
        clean_text("sectorid").alias("ops_sector_id"),
        trimmed("fueltypeid").alias("fuel_code"),
        clean_text("fueltypedescription").alias("fuel_name"),
        F.col("generation").alias("generation_thousand_mwh"),
        "cost",
        clean_text("cost_units").alias("cost_units"),
        "consumption_for_eg_btu", "total_consumption_btu",
        "fetched_at", "page_id", "row_no",
    ).where(F.col("month_date").isNotNull())


def stage_ops(raw: DataFrame, target: DataFrame | None = None) -> DataFrame:
    """Staged operations: one row per state, month, sector and fuel code, the last
    fetched record winning, upserted into `target`."""
    batch = keep_last_delivery(valid_ops_rows(raw), OPS_STAGE_KEY, ["fetched_at", "page_id", "row_no"])
    return upsert(target, batch.select(*OPS_STAGE_COLUMNS), OPS_STAGE_KEY)


def keyed_ops_deliveries(records: DataFrame, pages: DataFrame) -> DataFrame:
    """Every delivered operations record that can be staged, with its staged key; its figures are still text."""
    return delivered_ops(records, pages).where(
        is_two_letter_code("location") & is_year_month("period") & clean_text("fueltypeid").isNotNull()
    ).select(
        F.upper(trimmed("location")).alias("state_code"),
        first_of_month("period").alias("month_date"),
        clean_text("sectorid").alias("ops_sector_id"),
        trimmed("fueltypeid").alias("fuel_code"),
        "fuel_type_description", "generation", "cost", "cost_units", "consumption_for_eg_btu",
        "total_consumption_btu", "fetched_at", "page_id", "row_no",
    ).where(F.col("month_date").isNotNull())


def ops_figures() -> list[Column]:
    """The staged columns beside the key, from a keyed delivery."""
    return [
        clean_text("fuel_type_description").alias("fuel_name"),
        lenient_number("generation").alias("generation_thousand_mwh"),
        lenient_number("cost").alias("cost"),
        clean_text("cost_units").alias("cost_units"),
        lenient_number("consumption_for_eg_btu").alias("consumption_for_eg_btu"),
        lenient_number("total_consumption_btu").alias("total_consumption_btu"),
    ]


def stage_ops_from_delivered(records: DataFrame, pages: DataFrame, target: DataFrame | None = None) -> DataFrame:
    """Staged operations straight from delivered records, with a single shuffle.

    Equal to stage_ops(raw_ops(records, pages)): the staged key is a function of the
    delivered key and both dedupes use the same order, so the latest record of a staged
    key is always the latest of its delivered key too. Coercion runs after the shuffle."""
    latest = keep_last_delivery(keyed_ops_deliveries(records, pages), OPS_STAGE_KEY, ["fetched_at", "page_id", "row_no"])
    return upsert(target, latest.select(*OPS_STAGE_KEY, *ops_figures()), OPS_STAGE_KEY)


def fuel_group_map(records: DataFrame) -> DataFrame:
    """Every delivered (trimmed code, trimmed name) with its fuel group."""
    pairs = records.select(
        trimmed("fueltypeid").alias("fuel_code"), trimmed(F.col("fuel_type_description")).alias("fuel_name")
    ).distinct()
    return pairs.withColumn("fuel_group", fuel_group("fuel_code", "fuel_name"))


def best_fuel_rows(staged_ops: DataFrame, sector: str = "1") -> DataFrame:
    """Per state, month and fuel group of one sector: the single largest row (not a sum),
    ties to the larger cost with NULL cost last; 'other' fuels dropped."""
    rows = staged_ops.where(F.col("ops_sector_id") == sector).select(
        "state_code", "month_date", "fuel_code",
        fuel_group("fuel_code", "fuel_name").alias("fuel_group"),
        (F.greatest(F.col("generation_thousand_mwh"), F.lit(0.0)) * 1000.0).alias("generation_mwh"),
        "cost",
    ).where(F.col("fuel_group") != "other")
    best = keep_largest(rows, ["state_code", "month_date", "fuel_group"], "generation_mwh", "cost")
    return best.select("state_code", "month_date", "fuel_group", "fuel_code", "generation_mwh", "cost")


GROUPS = ["coal", "gas", "nuclear", "renew"]
CONTROLS_KEY = ["state_code", "month_date"]
CONTROLS_COLUMNS = [
    "state_code", "month_date", "generation_mwh_total",
    *[f"generation_mwh_{g}" for g in GROUPS],
    *[f"share_{g}" for g in GROUPS],
    "fuel_cost_proxy",
]


def _pick(group: str, col: str) -> Column:
    return F.max(F.when(F.col("fuel_group") == group, F.col(col)))


def generation_mix(best: DataFrame) -> DataFrame:
    """Pivot chosen fuel rows to one row per state-month: generation by group, the
    total as the larger of the reported total and the sum of the groups, shares clamped
    to [0, 1] (0 for an absent group, all NULL for a zero total) and chosen costs."""
    wide = best.groupBy(*CONTROLS_KEY).agg(
        _pick("total", "generation_mwh").alias("_reported_total"),
        *[_pick(g, "generation_mwh").alias(f"generation_mwh_{g}") for g in GROUPS],
        _pick("coal", "cost").alias("cost_coal"),
        _pick("gas", "cost").alias("cost_gas"),
    )
    parts = sum((F.coalesce(F.col(f"generation_mwh_{g}"), F.lit(0.0)) for g in GROUPS), F.lit(0.0))
    total = F.greatest(F.coalesce(F.col("_reported_total"), F.lit(0.0)), parts)
    wide = wide.withColumn("generation_mwh_total", total)
    for g in GROUPS:
        share = F.least(
            F.lit(1.0),
            F.greatest(F.lit(0.0), F.try_divide(F.col(f"generation_mwh_{g}"), F.col("generation_mwh_total"))),
        )
        wide = wide.withColumn(f"share_{g}", F.when(F.col("generation_mwh_total") != 0, share))
    return wide.drop("_reported_total")


def fuel_cost_zscores(mix: DataFrame) -> DataFrame:
    """Chosen coal and gas costs standardised against the whole table (population std).
    The statistics are global, so a new month changes every z: always recompute in full."""
    z = population_zscores(mix, {"cost_coal": "z_cost_coal", "cost_gas": "z_cost_gas"})
    return z.select("state_code", "month_date", "cost_coal", "cost_gas", "z_cost_coal", "z_cost_gas")


def state_month_controls(best: DataFrame, target: DataFrame | None = None) -> DataFrame:
    """Monthly generation mix, fuel shares and fuel-cost proxy per state, upserted into
    `target`. proxy = share_gas * z(cost_gas) + share_coal * z(cost_coal), NULL factors as 0."""
    mix = population_zscores(generation_mix(best), {"cost_coal": "z_cost_coal", "cost_gas": "z_cost_gas"})

    def zero(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0.0))

    mix = mix.withColumn(
        "fuel_cost_proxy", zero("share_gas") * zero("z_cost_gas") + zero("share_coal") * zero("z_cost_coal")
    )
    return upsert(target, mix.select(*CONTROLS_COLUMNS), CONTROLS_KEY)


# ---------------------------------------------------------------- facilities

FACILITY_STAGE_COLUMNS = [
    "facility_id", "name", "state_code", "county", "city", "status", "status_detail", "sizerank",
    "sizerank_numeric", "lat", "long", "facility_size_sqft", "mw_reported", "mw_imputed", "mw_final",
    "mw_source", "imputation_model", "imputation_notes", "updated_at",
]
FACILITY_FIELDS = ["name", "county", "city", "status", "status_detail", "sizerank"]


def operating_facilities(raw: DataFrame) -> DataFrame:
    """Operating raw facilities with a valid two-letter state and a non-blank id, their
    text trimmed; where trimmed ids coincide the later line (source_file, line_no) wins."""
    rows = raw.where(
        (F.lower(trimmed("status")) == "operating")
        & is_two_letter_code("state")
        & clean_text("facility_id").isNotNull()
    ).select(
        clean_text("facility_id").alias("facility_id"), F.col("facility_id").alias("delivered_id"),
        *[clean_text(c).alias(c) for c in FACILITY_FIELDS],
        F.upper(trimmed("state")).alias("state_code"),
        "sizerank_numeric", "lat", "long", "facility_size_sqft", "mw_high",
        "source_file", "line_no",
    )
    return keep_last(rows, ["facility_id"], ["source_file", "line_no"])


def reported_batch(raw: DataFrame, clock: Column) -> DataFrame:
    rows = operating_facilities(raw.where("mw_high is not null"))  # a later line without MW doesn't hide a reported one
    return rows.select(
        "facility_id", "name", "state_code", "county", "city", "status", "status_detail", "sizerank",
        "sizerank_numeric", "lat", "long", "facility_size_sqft",
        F.col("mw_high").alias("mw_reported"),
        F.lit(None).cast("double").alias("mw_imputed"),
        F.col("mw_high").alias("mw_final"),
        F.lit("reported").alias("mw_source"),
        F.lit(None).cast("string").alias("imputation_model"),
        F.lit(None).cast("string").alias("imputation_notes"),
        clock.alias("updated_at"),
    )


def stage_facilities_reported(raw: DataFrame, target: DataFrame | None = None, clock: Column | None = None) -> DataFrame:
    """Merge operating facilities that report capacity into the facility stage: reported
    MW is final; a stored imputed value is kept, model and notes cleared; stored
    facilities absent from the batch stay."""
    batch = reported_batch(raw, clock if clock is not None else F.current_timestamp())
    rules = {
        "mw_imputed": "old",
        "imputation_model": F.lit(None).cast("string"),
        "imputation_notes": F.lit(None).cast("string"),
    }
    return merge(target, batch, ["facility_id"], rules)


def state_exposure(facilities: DataFrame, clock: Column | None = None) -> DataFrame:
    """Data-center exposure per state from staged facilities (a full rebuild)."""
    total_mw = F.sum(F.coalesce(F.col("mw_final"), F.lit(0.0)))
    total_sqft = F.sum("facility_size_sqft")
    return facilities.where(F.col("state_code").isNotNull()).groupBy("state_code").agg(
        F.count(F.lit(1)).cast("int").alias("dc_count"),
        total_mw.alias("total_mw"),
        total_sqft.alias("total_sqft"),
        F.avg("mw_final").alias("avg_mw"),
        (F.try_divide(total_mw, F.nullif(total_sqft, F.lit(0.0))) * 100000.0).alias("mw_per_100k_sqft"),
        (clock if clock is not None else F.current_timestamp()).alias("updated_at"),
    )


EXPOSURE_COLUMNS = ["state_code", "dc_count", "total_mw", "total_sqft", "avg_mw", "mw_per_100k_sqft"]
