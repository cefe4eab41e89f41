"""Landing -> raw: resolve source names, add lineage and row hashes, coerce, keep the last delivery.

Each raw load is one lazy plan with a single shuffle, the keep-last aggregation on the
source key; the page lookup joins are left to adaptive execution, which broadcasts the
page table while it is small and falls back to a shuffle join when it is not.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattpanel.functions.coerce import lenient_number, rounded_int, strict_number
from wattpanel.functions.hashing import row_hash
from wattpanel.functions.text import (
    trimmed,
    empty_to_null,
    match_ignoring_underscores,
    redact_api_key,
    resolve_source_name,
    snake_case,
)
from wattpanel.operators.dedupe import keep_last_delivery

# ---------------------------------------------------------------- retail-sales pages

# Fields of a retail-sales record, in delivery order.
RETAIL_FIELDS = [
    "period", "stateid", "stateDescription", "sectorid", "sectorName",
    "customers", "price", "revenue", "sales",
    "customers-units", "price-units", "revenue-units", "sales-units",
]
RETAIL_KEY = ["period", "stateid", "sectorid"]
RETAIL_MEASURES = ["customers", "price", "revenue", "sales"]
RAW_RETAIL_COLUMNS = [
    "period", "stateid", "sectorid", "statedescription", "sectorname",
    "customers", "price", "revenue", "sales",
    "customerunits", "price_units", "revenue_units", "sales_units",
]
# Raw names the generic resolution cannot derive.
RETAIL_NAME_OVERRIDES = {"customers_units": "customerunits"}
RETAIL_HASH_COLUMNS = ["period", "stateid", "sectorid", "customers", "price", "revenue", "sales"]
RETAIL_REQUIRED = ["period", "stateid", "sectorid", "price", "sales", "customers", "revenue"]
DEFAULT_MONTHS = ("2022-01", "2025-06")


def _json_path(field: str) -> str:
    return f'$["{field}"]'


# What stands before a bare JSON number: other signs and whole strings; then the number itself.
_BARE_NUMBER = r'\G([^"0-9-]*+(?:"[^"\\]*+(?:\\.[^"\\]*+)*+"[^"0-9-]*+)*+)(-?[0-9][0-9.eE+-]*+)'


def quoted_numbers(body: str) -> Column:
    """JSON text with every number written as a string of the same characters."""
    return F.regexp_replace(body, _BARE_NUMBER, '$1"$2"')


def good_pages(pages: DataFrame) -> DataFrame:
    """Pages fetched with status 200, one row per page_id, body parsed into a VARIANT.

    The row hash needs numbers as delivered, but parsers turn 12.50 into 12.5, so numbers are
    put in quotes first. Quotes would also hide malformed numbers, so the body must parse without them
    too. A page whose data is no array has none.

    Pages are dealt by id before copies are dropped: their text compresses well, so a file split can
    hold far more of it than a task can sort."""
    ok = pages.where(F.col("http_status") == 200).repartition("page_id").dropDuplicates(["page_id"])
    parsed = F.when(F.try_parse_json("body").isNotNull(), F.try_parse_json(quoted_numbers("body")))
    return ok.withColumn("_v", parsed).withColumn(
        "_data", F.expr("try_variant_get(_v, '$.response.data', 'array<variant>')")
    )


def retail_records(pages: DataFrame) -> DataFrame:
    """Every record of every parsed page, its fields as delivered text, with its page,
    request, fetch time and position in the page."""
    exploded = good_pages(pages).where(F.col("_data").isNotNull()).select(
        "page_id", "request_id", "fetched_at", F.posexplode("_data").alias("record_pos", "_r")
    )
    fields = [
        F.expr(f"variant_get(_r, '{_json_path(f)}', 'string')").alias(f) for f in RETAIL_FIELDS
    ]
    return exploded.select("page_id", "request_id", "fetched_at", "record_pos", "_r", *fields)


def retail_field_presence(pages: DataFrame) -> DataFrame:
    """For each required retail field, whether any record carries it (one small row)."""
    recs = good_pages(pages).where(F.col("_data").isNotNull()).select(F.explode("_data").alias("_r"))
    return recs.agg(
        *[F.bool_or(F.expr(f"variant_get(_r, '{_json_path(f)}') is not null")).alias(f) for f in RETAIL_REQUIRED]
    )


def retail_raw_names() -> dict[str, str]:
    return {f: resolve_source_name(f, RAW_RETAIL_COLUMNS, RETAIL_NAME_OVERRIDES) or f for f in RETAIL_FIELDS}


def raw_retail(
    pages: DataFrame,
    states: Sequence[str] | None = None,
    months: tuple[str, str] = DEFAULT_MONTHS,
) -> DataFrame:
    """The raw retail table of all records in the pages."""
    return latest_retail_records(retail_records(pages).drop("_r"), states, months)


def latest_retail_records(
    records: DataFrame,
    states: Sequence[str] | None = None,
    months: tuple[str, str] = DEFAULT_MONTHS,
) -> DataFrame:
    """Raw retail table: records restricted to the requested states and inclusive month
    range, hashed as delivered, measures coerced leniently, the last delivery per
    (period, stateid, sectorid) kept."""
    recs = records.where(F.col("period").between(months[0], months[1]))
    if states is not None:
        recs = recs.where(trimmed("stateid").isin(list(states)))
    names = retail_raw_names()
    latest = keep_last_delivery(recs, RETAIL_KEY, ["fetched_at", "page_id", "record_pos"])
    return latest.select(
        *[
            (lenient_number(f) if f in RETAIL_MEASURES else F.col(f)).alias(names[f])
            for f in RETAIL_FIELDS
        ],
        row_hash(RETAIL_HASH_COLUMNS).alias("source_row_hash"),
        "fetched_at", "page_id", "request_id", "record_pos",
    )


RAW_RETAIL_OUTPUT = RAW_RETAIL_COLUMNS + ["source_row_hash", "fetched_at", "page_id"]

# ---------------------------------------------------------------- operations records

OPS_KEY = ["period", "location", "sectorid", "fueltypeid"]
OPS_MEASURES = [
    "generation", "cost", "consumption_for_eg", "consumption_for_eg_btu",
    "total_consumption", "total_consumption_btu",
]
RAW_OPS_COLUMNS = [
    "period", "location", "sectorid", "fueltypeid",
    "statedescription", "sectordescription", "fueltypedescription",
    *OPS_MEASURES,
    *[f"{m}_units" for m in OPS_MEASURES],
]
OPS_HASH_COLUMNS = ["period", "location", "sectorid", "fueltypeid", "generation", "cost", "total_consumption_btu"]
OPS_REQUIRED = ["period", "location", "sectorid", "fueltypeid", "generation", "cost"]
OPS_SOURCE_NAME = "operational-data"
RAW_OPS_OUTPUT = [
    "period", "location", "sectorid", "fueltypeid", "statedescription", "sectordescription",
    "fueltypedescription", *OPS_MEASURES, "generation_units", "cost_units", "source_ref",
    "source_row_hash", "fetched_at", "page_id", "row_no", "consumption_for_eg_units",
    "consumption_for_eg_btu_units", "total_consumption_units", "total_consumption_btu_units",
]


def ops_page_lineage(pages: DataFrame) -> DataFrame:
    """Lineage of every operations page, the api key removed from its request reference."""
    return pages.select(
        "page_id",
        F.lit(OPS_SOURCE_NAME).alias("source_name"),
        redact_api_key("request_url").alias("source_ref"),
        F.col("fetched_at").alias("ingested_at"),
    )


def delivered_ops(records: DataFrame, pages: DataFrame) -> DataFrame:
    """Records of status-200 pages with the page's request and fetch time (narrow page
    columns only, so the page side stays small enough to broadcast)."""
    ok = pages.where(F.col("http_status") == 200).select("page_id", "request_id", "fetched_at")
    return records.join(ok, "page_id")


def page_refs(pages: DataFrame) -> DataFrame:
    """Redacted request reference per page: the regex runs once per page, not per record."""
    return pages.select("page_id", redact_api_key("request_url").alias("source_ref"))


def ops_raw_names(columns: Sequence[str]) -> dict[str, str]:
    skip = {"page_id", "row_no"}
    return {c: (resolve_source_name(c, RAW_OPS_COLUMNS) or c) for c in columns if c not in skip}


def raw_ops(records: DataFrame, pages: DataFrame) -> DataFrame:
    """Raw operations table: one row per source key exactly as delivered (NULL equals
    NULL), the last record by (fetched_at, page_id, row_no). Coercion, hashing and the
    long request reference all come after the dedupe: they run on the surviving rows,
    in parallel after the shuffle, and the reference never travels through it."""
    names = ops_raw_names(records.columns)
    d = delivered_ops(records, pages)
    latest = keep_last_delivery(d, OPS_KEY, ["fetched_at", "page_id", "row_no"])
    out = latest.select(
        *[(lenient_number(c) if names[c] in OPS_MEASURES else F.col(c)).alias(names[c]) for c in names],
        row_hash(OPS_HASH_COLUMNS).alias("source_row_hash"),
        "fetched_at", "page_id", "row_no", "request_id",
    )
    return out.join(page_refs(pages), "page_id").select(
        *out.columns, "source_ref", F.lit(OPS_SOURCE_NAME).alias("source_name"), F.col("fetched_at").alias("ingested_at"),
    )


# ---------------------------------------------------------------- facility exports

RAW_FACILITY_COLUMNS = [
    "facility_id", "name", "address", "city", "state", "zip", "county", "lat", "long", "status",
    "status_detail", "sizerank", "sizerank_numeric", "mw_high", "facility_size_sqft",
    "property_size_acres", "number_of_generators", "number_of_buildings", "purpose",
    "power_source", "cooling_type", "cooling_source", "dedicated_power_plant", "operator",
    "tenant", "expected_date_online", "project_cost", "other_info", "location_confidence",
    "location_determination", "date_created", "date_updated",
    *[f"info_source_{i}" for i in range(1, 9)],
]
FACILITY_DOUBLES = ["lat", "long", "mw_high", "facility_size_sqft"]
FACILITY_HASH_COLUMNS = [
    "facility_id", "name", "state", "county", "city", "lat", "long", "status", "mw_high",
    "sizerank", "facility_size_sqft",
]
FACILITY_REQUIRED = ["facility_id", "state", "status", "mw_high", "lat", "long"]
FACILITY_SOURCE_NAME = "facility_sheet"
FACILITY_LINEAGE = ["source_file", "line_no"]
RAW_FACILITY_OUTPUT = [
    "facility_id", "name", "state", "county", "city", "status", "status_detail", "sizerank",
    "sizerank_numeric", "lat", "long", "mw_high", "facility_size_sqft", "property_size_acres",
    "purpose", "operator", "source_name", "source_ref", "source_row_hash",
]


def facility_header_map(columns: Sequence[str]) -> list[tuple[str, str, str | None]]:
    """(header, snake-case name, raw column it fills) for every export column."""
    out = []
    for h in columns:
        if h in FACILITY_LINEAGE:
            continue
        s = snake_case(h)
        out.append((h, s, match_ignoring_underscores(s, RAW_FACILITY_COLUMNS)))
    return out


def snake_case_columns(sheet: DataFrame) -> DataFrame:
    """Rename export headers to snake case, keeping the lineage columns."""
    return sheet.toDF(*[c if c in FACILITY_LINEAGE else snake_case(c) for c in sheet.columns])


def latest_facility_lines(sheet: DataFrame) -> DataFrame:
    """The last delivered line per facility id as delivered (padded or upper-case ids are
    their own keys), in (source_file, line_no) order; exact copies count once."""
    return keep_last_delivery(snake_case_columns(sheet), ["facility_id"], FACILITY_LINEAGE)


def raw_facilities(lines: DataFrame, ingested_at: Column | None = None) -> DataFrame:
    """Conform latest facility lines to the raw facility schema: raw names, empty text as
    NULL, strict numbers, rounded size rank, hash of delivered text, lineage."""
    mapping = {c: match_ignoring_underscores(c, RAW_FACILITY_COLUMNS) for c in lines.columns if c not in FACILITY_LINEAGE}
    src = {raw: c for c, raw in mapping.items() if raw is not None}
    extra = [c for c, raw in mapping.items() if raw is None]

    def delivered(raw: str) -> Column:
        return F.col(src[raw]) if raw in src else F.lit(None).cast("string")

    cols = []
    for raw in RAW_FACILITY_COLUMNS:
        if raw in FACILITY_DOUBLES:
            cols.append(strict_number(delivered(raw)).alias(raw))
        elif raw == "sizerank_numeric":
            cols.append(rounded_int(delivered(raw)).alias(raw))
        else:
            cols.append(empty_to_null(delivered(raw)).alias(raw))
    hash_cols = [delivered(c) for c in FACILITY_HASH_COLUMNS]
    return lines.select(
        *cols,
        *[empty_to_null(F.col(c)).alias(c) for c in extra],
        F.lit(FACILITY_SOURCE_NAME).alias("source_name"),
        F.col("source_file").alias("source_ref"),
        row_hash(hash_cols).alias("source_row_hash"),
        "source_file", "line_no",
        (ingested_at if ingested_at is not None else F.current_timestamp()).alias("ingested_at"),
    )


def missing_required(columns: Sequence[str], required: Sequence[str]) -> list[str]:
    have = set(columns)
    return [c for c in required if c not in have]
