"""Source audits: delivery reconciliation, revision history, coercion losses, profiles.

These read the landed tables (or the raw layer) and summarise what arrived, so a pull
can be judged before it is loaded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattpanel.functions.coerce import is_plain_number, lenient_number, strict_number
from wattpanel.functions.hashing import row_hash
from wattpanel.functions.text import trimmed, clean_text, first_of_month, is_two_letter_code, is_year_month
from wattpanel.plans import ingest
from wattpanel.functions.classify import fuel_group


def page_total_reconciliation(pages: DataFrame, records: DataFrame) -> DataFrame:
    """Per request: good pages, failed attempts, announced total, delivered records, gap."""
    ok = pages.where(F.col("http_status") == 200)
    per_req = pages.groupBy("request_id").agg(
        F.count_distinct(F.when(F.col("http_status") == 200, F.col("page_id"))).alias("pages_ok"),
        F.count_if(F.col("http_status") != 200).alias("failed_attempts"),
        F.max(F.when(F.col("http_status") == 200, F.col("total"))).alias("announced_total"),
        F.min("fetched_at").alias("first_fetch"),
        F.max("fetched_at").alias("last_fetch"),
    )
    delivered = (
        records.select("page_id", "row_no").distinct()
        .join(ok.select("page_id", "request_id").distinct(), "page_id")
        .groupBy("request_id").agg(F.count(F.lit(1)).alias("delivered"))
    )
    out = per_req.join(delivered, "request_id", "left").withColumn(
        "delivered", F.coalesce(F.col("delivered"), F.lit(0)).cast("long")
    )
    gap = (F.col("announced_total") - F.col("delivered")).cast("long")
    return out.select(
        "request_id", F.col("pages_ok").cast("long"), F.col("failed_attempts").cast("long"),
        F.col("announced_total").cast("long"), "delivered", gap.alias("gap"),
        F.coalesce(gap <= 0, F.lit(False)).alias("complete"), "first_fetch", "last_fetch",
    )


def _announced_total() -> Column:
    """A retail page's total, whether a JSON integer or its text; NULL if it is neither."""
    total = F.expr("try_variant_get(_v, '$.response.total', 'string')")
    return F.when(total.rlike("^[+-]?[0-9]+$"), total.try_cast("long"))


def retail_total_reconciliation(pages: DataFrame) -> DataFrame:
    """Per retail request: usable and other pages, the announced total, and the records delivered.

    A record that the next page repeats counts once against the total."""
    usable = ingest.good_pages(pages).where("_data is not null")
    totals = usable.groupBy("request_id").agg(F.count("*").alias("pages_ok"), F.max(_announced_total()).alias("announced_total"))
    records = ingest.retail_records(pages).groupBy("request_id").agg(
        F.count("*").alias("delivered"), F.count_distinct(F.struct("period", "stateid", "sectorid")).alias("distinct_records"))
    requests = pages.groupBy("request_id").agg(F.count_distinct("page_id").alias("pages"))
    joined = requests.join(totals, "request_id", "left").join(records, "request_id", "left").fillna(0, ["pages_ok", "delivered", "distinct_records"])
    gap = F.col("announced_total") - F.col("distinct_records")
    return joined.select(
        "request_id", "pages_ok", (F.col("pages") - F.col("pages_ok")).alias("pages_failed"), "announced_total",
        "delivered", "distinct_records", gap.alias("gap"), (gap <= 0).alias("complete"))


def rejected_retail_pages(pages: DataFrame) -> DataFrame:
    """Every page without usable records, why, and whether a retry delivered its range."""
    usable = ingest.good_pages(pages).where("_data is not null")
    rejected = pages.dropDuplicates(["page_id"]).join(usable.select("page_id"), "page_id", "left_anti")
    ranges = usable.select("request_id", "offset").distinct().withColumn("recovered", F.lit(True))
    return rejected.join(ranges, ["request_id", "offset"], "left").select(
        "page_id", "request_id", "offset", "http_status", "fetched_at",
        F.when(F.col("http_status") == 200, "body").otherwise("status").alias("reason"),
        F.coalesce("recovered", F.lit(False)).alias("recovered"), "body")


def missing_page_ranges(retail_pages: DataFrame, ops_pages: DataFrame) -> DataFrame:
    """The runs of record positions that each request announced but no usable page delivered.

    A page delivers from its offset on as many positions as it has records, its length at most. A request
    that never told its total has one run without an end, from 0."""
    usable = ingest.good_pages(retail_pages).where("_data is not null")
    sources = {
        "retail": (retail_pages, usable.select("request_id", "offset", "length", F.size("_data").alias("n"), _announced_total().alias("total"))),
        "operations": (ops_pages, ops_pages.where("http_status = 200").select("request_id", "offset", "length", F.col("rows_returned").alias("n"), "total")),
    }
    parts = []
    for source, (pages, good) in sources.items():
        totals = good.groupBy("request_id").agg(F.max("total").cast("long").alias("total"))
        requests = pages.select("request_id").distinct().join(totals, "request_id", "left")
        covered = good.select("request_id", F.col("offset").cast("long").alias("low"), (F.col("offset") + F.least("n", "length")).cast("long").alias("high"))
        parts.append(requests.join(covered.where("high > low").distinct(), "request_id", "left").withColumn("source", F.lit(source)))
    rows = parts[0].unionByName(parts[1])
    # an empty interval at the total closes the last gap
    ends = rows.select("source", "request_id", "total", F.col("total").alias("low"), F.col("total").alias("high")).distinct()
    before = Window.partitionBy("source", "request_id").orderBy("low", "high").rowsBetween(Window.unboundedPreceding, -1)
    known = rows.where("total is not null and low < total").unionByName(ends.where("total is not null"))
    gaps = known.withColumn("reached", F.coalesce(F.max("high").over(before), F.lit(0).cast("long"))).where("reached < low")
    unknown = rows.where("total is null").select("source", "request_id").distinct()
    return gaps.select("source", "request_id", F.col("reached").alias("range_start"), F.col("low").alias("range_end")).unionByName(
        unknown.select("source", "request_id", F.lit(0).cast("long").alias("range_start"), F.lit(None).cast("long").alias("range_end")))


def record_hashes(records: DataFrame) -> DataFrame:
    """Change-detection hash of every delivered operations record (copies once)."""
    return records.select("page_id", "row_no", row_hash(ingest.OPS_HASH_COLUMNS).alias("row_hash")).dropDuplicates(
        ["page_id", "row_no"]
    )


def dedupe_conflicts(records: DataFrame, pages: DataFrame) -> DataFrame:
    """Source keys delivered more than once with differing content, and how far revisions
    moved generation."""
    d = ingest.delivered_ops(records, pages).select(
        *ingest.OPS_KEY, "page_id", "row_no", "fetched_at",
        row_hash(ingest.OPS_HASH_COLUMNS).alias("_h"),
        lenient_number("generation").alias("_g"),
    ).dropDuplicates(["page_id", "row_no"])
    order = F.struct("fetched_at", "page_id", "row_no")
    per_key = d.groupBy(*ingest.OPS_KEY).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_distinct("_h").alias("n_versions"),
        F.min_by("_g", order).alias("first_generation"),
        F.max_by("_g", order).alias("last_generation"),
        (F.max("_g") - F.min("_g")).alias("max_abs_change"),
    )
    return per_key.where(F.col("n_versions") >= 2).select(
        *ingest.OPS_KEY, F.col("n_records").cast("long"), F.col("n_versions").cast("long"),
        "first_generation", "last_generation", "max_abs_change",
    )


def numeric_coercion_audit(records: DataFrame, measures: list[str] = ingest.OPS_MEASURES) -> DataFrame:
    """Per measure: NULL, plain numbers, numbers only after lenient cleaning, and values lost."""
    aggs = []
    for m in measures:
        x = F.col(m)
        plain = x.isNotNull() & is_plain_number(x)
        cleaned = x.isNotNull() & ~is_plain_number(x) & lenient_number(x).isNotNull()
        lost = x.isNotNull() & ~is_plain_number(x) & lenient_number(x).isNull()
        aggs += [
            F.count_if(x.isNull()).alias(f"{m}__null"), F.count_if(plain).alias(f"{m}__plain"),
            F.count_if(cleaned).alias(f"{m}__cleaned"), F.count_if(lost).alias(f"{m}__lost"),
        ]
    agg = records.agg(*aggs)
    rows = [
        F.struct(F.lit(m).alias("measure"), *[F.col(f"{m}__{k}").cast("long").alias(f"n_{k}") for k in ("null", "plain", "cleaned", "lost")])
        for m in measures
    ]
    return agg.select(F.explode(F.array(*rows)).alias("_r")).select("_r.*")


def retail_revision_log(pages: DataFrame) -> DataFrame:
    """Per staged retail key: deliveries, requests, distinct sales values, first and last
    delivered sales and fetch times."""
    recs = ingest.retail_records(pages)
    keyed = recs.where(
        is_two_letter_code("stateid") & is_year_month("period") & clean_text("sectorid").isNotNull()
    ).select(
        F.upper(trimmed("stateid")).alias("state_code"),
        first_of_month("period").alias("month_date"),
        F.upper(trimmed("sectorid")).alias("sector_code"),
        lenient_number("sales").alias("sales_mkwh"),
        "fetched_at", "page_id", "record_pos", "request_id",
    ).where(F.col("month_date").isNotNull())
    order = F.struct("fetched_at", "page_id", "record_pos")
    out = keyed.groupBy("state_code", "month_date", "sector_code").agg(
        F.count(F.lit(1)).alias("n_deliveries"),
        F.count_distinct("request_id").alias("n_requests"),
        F.count_distinct("sales_mkwh").alias("n_sales_values"),
        F.min_by("sales_mkwh", order).alias("first_sales"),
        F.max_by("sales_mkwh", order).alias("last_sales"),
        F.min_by("fetched_at", order).alias("first_fetched"),
        F.max_by("fetched_at", order).alias("last_fetched"),
    )
    return out.select(
        "state_code", "month_date", "sector_code", F.col("n_deliveries").cast("long"),
        F.col("n_requests").cast("long"), F.col("n_sales_values").cast("long"), "first_sales", "last_sales",
        (F.col("n_sales_values") > 1).alias("revised"), "first_fetched", "last_fetched",
    )


def facility_change_history(sheet: DataFrame) -> DataFrame:
    """Each facility across exports: first and last listing, presence in the latest
    export, first export operating, first export with a reported MW, status changes."""
    lines = ingest.snake_case_columns(sheet).select(
        F.lower(trimmed("facility_id")).alias("facility_key"), "source_file", "line_no", "status", "mw_high"
    )
    per_export = lines.groupBy("facility_key", "source_file").agg(
        F.max_by(F.struct("status", "mw_high"), "line_no").alias("_last")
    ).select(
        "facility_key", "source_file",
        F.lower(trimmed("_last.status")).alias("_status"),
        strict_number("_last.mw_high").isNotNull().alias("_has_mw"),
    )
    latest = sheet.agg(F.max("source_file")).first()[0]
    w = Window.partitionBy("facility_key").orderBy("source_file")
    prev = F.lag("_status").over(w)
    changes = per_export.withColumn(
        "_changed",
        F.when(F.row_number().over(w) == 1, 0).when(~prev.eqNullSafe(F.col("_status")), 1).otherwise(0),
    )
    hist = changes.groupBy("facility_key").agg(
        F.count(F.lit(1)).cast("int").alias("n_exports"),
        F.min("source_file").alias("first_export"),
        F.max("source_file").alias("last_export"),
        F.min(F.when(F.col("_status") == "operating", F.col("source_file"))).alias("first_operating_export"),
        F.min(F.when(F.col("_has_mw"), F.col("source_file"))).alias("first_mw_export"),
        F.sum("_changed").cast("int").alias("status_changes"),
    )
    return hist.select(
        "facility_key", "n_exports", "first_export", "last_export",
        F.coalesce(F.col("last_export") == F.lit(latest), F.lit(False)).alias("in_latest"),
        "first_operating_export", "first_mw_export", "status_changes",
    )


def approx_distinct_keys(records: DataFrame, pages: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per request: exact delivered records and HyperLogLog++ estimates of distinct source
    keys and locations (mergeable sketches, no exact distinct shuffle)."""
    d = ingest.delivered_ops(records, pages)
    key = F.concat_ws("\u0001", *[F.coalesce(F.col(k), F.lit("\u0000")) for k in ingest.OPS_KEY])
    per = d.groupBy("request_id").agg(
        F.approx_count_distinct(key, rsd).alias("approx_keys"),
        F.approx_count_distinct("location", rsd).alias("approx_locations"),
    )
    exact = d.select("request_id", "page_id", "row_no").distinct().groupBy("request_id").agg(
        F.count(F.lit(1)).alias("n_records_exact")
    )
    return exact.join(per, "request_id").select(
        "request_id", F.col("n_records_exact").cast("long"), F.col("approx_keys").cast("long"),
        F.col("approx_locations").cast("long"),
    )


def approx_generation_quantiles(staged_ops: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90, p99 of staged generation per fuel group (Greenwald-Khanna
    sketches merged across tasks; rank error at most 1/accuracy)."""
    g = staged_ops.where(F.col("generation_thousand_mwh").isNotNull()).withColumn(
        "fuel_group", fuel_group("fuel_code", "fuel_name")
    )
    q = F.percentile_approx("generation_thousand_mwh", [0.5, 0.9, 0.99], accuracy)
    return g.groupBy("fuel_group").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "fuel_group", F.col("n").cast("long"), F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )

