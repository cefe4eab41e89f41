"""Source jobs: lineage, hashes, name resolution, delivery audits and table profiles."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattpanel.functions.classify import fuel_group
from wattpanel.functions.text import normalize_source_name, resolve_source_name
from wattpanel.operators import profile as P
from wattpanel.operators import quality as Q
from wattpanel.operators.stats import summarize
from wattpanel.plans import audit, ingest
from wattpanel.plans.warehouse import Warehouse
from wattpanel.sources.landing import LANDED_TABLES, read_landed


def _w(spark: SparkSession, landing: str) -> Warehouse:
    return Warehouse(spark, landing)


def lineage_redaction(spark: SparkSession, landing: str) -> DataFrame:
    """Lineage of every operations page with the api key redacted."""
    return ingest.ops_page_lineage(read_landed(spark, landing, "ops_pages"))


def raw_row_hash(spark: SparkSession, landing: str) -> DataFrame:
    """Change-detection hash of every delivered operations record."""
    return audit.record_hashes(read_landed(spark, landing, "ops_records"))


def page_total_reconciliation(spark: SparkSession, landing: str) -> DataFrame:
    """Announced against delivered records per operations request."""
    return audit.page_total_reconciliation(read_landed(spark, landing, "ops_pages"), read_landed(spark, landing, "ops_records"))


def retail_total_reconciliation(spark: SparkSession, landing: str) -> DataFrame:
    """Announced against delivered records per retail request."""
    return audit.retail_total_reconciliation(read_landed(spark, landing, "retail_pages"))


def missing_page_ranges(spark: SparkSession, landing: str) -> DataFrame:
    """Record ranges that requests announced but never delivered, to fetch just these again."""
    return audit.missing_page_ranges(read_landed(spark, landing, "retail_pages"), read_landed(spark, landing, "ops_pages"))


def rejected_retail_pages(spark: SparkSession, landing: str) -> DataFrame:
    """Retail pages that the ingest could not use, so that lost ranges can be fetched again."""
    return audit.rejected_retail_pages(read_landed(spark, landing, "retail_pages"))


def facility_header_map(spark: SparkSession, landing: str) -> DataFrame:
    """Facility export headers with their snake-case and raw column names."""
    cols = read_landed(spark, landing, "facility_sheet").columns
    return spark.createDataFrame(ingest.facility_header_map(cols), "header string, snake_name string, raw_column string")


def ops_column_resolution(spark: SparkSession, landing: str) -> DataFrame:
    """Operations source field names resolved to raw column names."""
    cols = [c for c in read_landed(spark, landing, "ops_records").columns if c not in ("page_id", "row_no")]
    rows = [(c, normalize_source_name(c), resolve_source_name(c, ingest.RAW_OPS_COLUMNS)) for c in cols]
    return spark.createDataFrame(rows, "source_name string, resolved string, raw_column string")


def numeric_coercion_audit(spark: SparkSession, landing: str) -> DataFrame:
    """How each operations measure fares under lenient coercion."""
    return audit.numeric_coercion_audit(read_landed(spark, landing, "ops_records"))


def dedupe_conflicts(spark: SparkSession, landing: str) -> DataFrame:
    """Operations keys delivered with differing content."""
    return audit.dedupe_conflicts(read_landed(spark, landing, "ops_records"), read_landed(spark, landing, "ops_pages"))


def retail_revision_log(spark: SparkSession, landing: str) -> DataFrame:
    """How often and how much each retail sales figure was revised across pulls."""
    return audit.retail_revision_log(read_landed(spark, landing, "retail_pages"))


def facility_change_history(spark: SparkSession, landing: str) -> DataFrame:
    """Each facility traced across exports."""
    return audit.facility_change_history(read_landed(spark, landing, "facility_sheet"))


def approx_distinct_keys(spark: SparkSession, landing: str) -> DataFrame:
    """Sketch estimates of distinct keys and locations per operations request."""
    return audit.approx_distinct_keys(read_landed(spark, landing, "ops_records"), read_landed(spark, landing, "ops_pages"))


def approx_generation_quantiles(spark: SparkSession, landing: str) -> DataFrame:
    """Approximate generation percentiles per fuel group."""
    return audit.approx_generation_quantiles(_w(spark, landing).stage_ops)


def required_columns_check(spark: SparkSession, landing: str) -> DataFrame:
    """Required columns per source and whether each is present (raises if any is missing)."""
    fac = set(ingest.snake_case_columns(read_landed(spark, landing, "facility_sheet")).columns)
    ops = set(read_landed(spark, landing, "ops_records").columns)
    presence = ingest.retail_field_presence(read_landed(spark, landing, "retail_pages"))
    static = [("facilities", c, c in fac) for c in ingest.FACILITY_REQUIRED] + [
        ("operations", c, c in ops) for c in ingest.OPS_REQUIRED
    ]
    base = spark.createDataFrame(static, "source string, column_name string, present boolean")
    retail = presence.select(
        F.explode(F.array(*[
            F.struct(F.lit("retail").alias("source"), F.lit(c).alias("column_name"),
                     F.coalesce(F.col(c), F.lit(False)).alias("present"))
            for c in ingest.RETAIL_REQUIRED
        ])).alias("_r")
    ).select("_r.*")
    out = base.unionByName(retail)
    missing = [f"{r.source}.{r.column_name}" for r in out.where(~F.col("present")).collect()]
    if missing:
        raise Q.GateFailure(f"missing required columns: {', '.join(missing)}")
    return out


def dataset_overview(spark: SparkSession, landing: str) -> DataFrame:
    """Size, duplicate rows and missing cells of each landed table."""
    parts = [P.dataset_overview(read_landed(spark, landing, t), t) for t in LANDED_TABLES]
    return reduce(lambda a, b: a.unionByName(b), parts)


def column_profile(spark: SparkSession, landing: str) -> DataFrame:
    """Per-column profile of the facility export."""
    return P.column_profile(read_landed(spark, landing, "facility_sheet"))


def key_overview(spark: SparkSession, landing: str) -> DataFrame:
    """Duplicate and incomplete keys of the operations source."""
    return P.key_overview(read_landed(spark, landing, "ops_records"), ingest.OPS_KEY, "ops_records")


def invalid_state_codes(spark: SparkSession, landing: str) -> DataFrame:
    """Non-NULL facility state values that are not exactly two ASCII letters."""
    return P.invalid_codes(read_landed(spark, landing, "facility_sheet"), "state")


def status_value_counts(spark: SparkSession, landing: str) -> DataFrame:
    """The ten most frequent raw facility status values, NULL included."""
    return P.value_counts(read_landed(spark, landing, "facility_sheet"), "status", 10)


PROFILE_PROBS = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def profile_report(spark: SparkSession, landing: str) -> DataFrame:
    """Distribution profile of each coerced operations measure over the whole raw table."""
    raw = _w(spark, landing).raw_ops
    stats = summarize(raw, ingest.OPS_MEASURES, (), PROFILE_PROBS, "measure")
    long = raw.select(
        F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("v")) for m in ingest.OPS_MEASURES])).alias("_kv")
    ).select("_kv.*").where(F.col("v").isNotNull())
    freq = long.groupBy("measure", "v").agg(F.count(F.lit(1)).alias("c"))
    top = freq.groupBy("measure").agg(F.max_by(F.struct("v", "c"), F.struct("c", -F.col("v"))).alias("_t"))
    return stats.join(top, "measure", "left").select(
        "measure", F.col("n").cast("long"), F.col("n_missing").cast("long"), F.col("n_zero").cast("long"),
        "mean", "std", "min", "p25", "p50", "p75", "max",
        F.col("_t.v").alias("top_value"), F.col("_t.c").cast("long").alias("top_count"),
    )


def ops_measure_describe(spark: SparkSession, landing: str) -> DataFrame:
    """Generation and cost statistics per fuel group of staged operations."""
    staged = _w(spark, landing).stage_ops.withColumn("fuel_group", fuel_group("fuel_code", "fuel_name"))
    stats = summarize(staged, ["generation_thousand_mwh", "cost"], ["fuel_group"], PROFILE_PROBS, "measure")
    return stats.select(
        "fuel_group", "measure", F.col("n").cast("long").alias("count"), "mean", "std", "min", "p25", "p50", "p75", "max"
    )


def facility_totals_by_state(spark: SparkSession, landing: str) -> DataFrame:
    """Raw facilities and missing capacity per state, largest total capacity first."""
    raw = _w(spark, landing).raw_facilities
    return facility_totals(raw).orderBy(F.desc("total_mw"), F.asc_nulls_last("state"))


def facility_totals(raw: DataFrame) -> DataFrame:
    return raw.groupBy("state").agg(
        F.count(F.lit(1)).alias("n_facilities"),
        F.count_if(F.col("mw_high").isNull()).alias("n_mw_missing"),
        F.sum(F.coalesce(F.col("mw_high"), F.lit(0.0))).alias("total_mw"),
    )


def top_states_by_mw(spark: SparkSession, landing: str) -> DataFrame:
    """The ten states with the most reported capacity."""
    totals = facility_totals(_w(spark, landing).raw_facilities)
    order = [F.desc("total_mw"), F.asc_nulls_last("state")]
    return totals.orderBy(*order).limit(10).select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "state", "total_mw", "n_facilities"
    )


def facility_sample(spark: SparkSession, landing: str, n: int = 500, seed: int = 7) -> DataFrame:
    """A reproducible fixed-size sample of raw facilities: the n smallest seeded hashes of
    the facility id, independent of partitioning."""
    raw = _w(spark, landing).raw_facilities
    ranked = raw.withColumn("_h", F.xxhash64(F.lit(seed), "facility_id"))
    return ranked.orderBy("_h", "facility_id").limit(n).select("facility_id", "state", "status", "mw_high")
