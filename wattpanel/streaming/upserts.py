"""Streaming upserts that converge to the batch result whatever the arrival order.

Each micro-batch is reduced to the latest record per staged key and merged into the
stored table by the delivery order kept with every row (fetch time, page, position), so
a late older record never replaces a newer one and a replayed or repeated page changes
nothing. Progress lives in the stream checkpoint; the stored table is versioned, so a
stop between writing and publishing a version leaves the previous version current and
the replayed batch rewrites the same content.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattpanel.operators.dedupe import keep_last
from wattpanel.plans import ingest, stage
from wattpanel.sources.store import TableStore, materialize


def merge_latest(stored: DataFrame | None, batch: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Stored rows whose key is untouched stay; touched keys keep their latest row by `order`."""
    latest = keep_last(batch, keys, order)
    if stored is None:
        return latest
    touched = latest.select(*keys)
    cond = [stored[k].eqNullSafe(touched[k]) for k in keys]
    on = cond[0]
    for c in cond[1:]:
        on = on & c
    keep = stored.join(touched, on, "left_anti")
    hit = stored.join(touched, on, "left_semi")
    return keep.unionByName(keep_last(hit.unionByName(latest.select(*stored.columns)), keys, order))


def upsert_slices(store: TableStore, table: str, rows: DataFrame, keys: Sequence[str], order: Sequence[str], slice_by: str) -> None:
    """Merge rows into a stored table, reading and writing only the slices that they fall in.

    `slice_by` is an SQL expression that depends on the keys alone and has few values, such as months."""
    slice_col = F.coalesce(F.expr(slice_by).cast("string"), F.lit("none"))
    rows = materialize(keep_last(rows, keys, order), "batch")
    touched = [r[0] for r in rows.select(slice_col).distinct().collect()]
    if touched:
        store.write_slices(merge_latest(store.read(table, touched), rows, keys, order), table, slice_col)
        store.drop_replaced()


def run_upsert_stream(
    stream: DataFrame,
    store: TableStore,
    table: str,
    keys: Sequence[str],
    order: Sequence[str],
    slice_by: str,
    checkpoint: str,
    prepare: Callable[[DataFrame, int], DataFrame],
) -> DataFrame:
    """Drive `stream` to the end of the available input (availableNow) and return the
    stored table. `prepare(batch, batch_id)` turns a micro-batch into staged rows that
    carry the `order` columns."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        upsert_slices(store, table, prepare(batch, batch_id), keys, order, slice_by)

    q = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))
    out = store.read(table)
    if out is None:
        empty = stream.sparkSession.createDataFrame([], stream.schema)
        return prepare(empty, -1)
    return out


OPS_ORDER = ["fetched_at", "page_id", "row_no"]
RETAIL_ORDER = ["fetched_at", "page_id", "record_pos"]
FACILITY_ORDER = ["source_file", "line_no"]
BY_MONTH = "date_format(month_date, 'yyyy-MM')"
BY_FACILITY = "pmod(xxhash64(facility_id), 16)"


def ops_stream_upsert(spark: SparkSession, records: DataFrame, pages: DataFrame, store: TableStore,
                      checkpoint: str, table: str = "stream/ops_state_month_fuel") -> DataFrame:
    """Keep staged operations current from a stream of delivered records; `pages` is a
    static lookup and only records of status-200 pages count."""

    def prepare(batch: DataFrame, _bid: int) -> DataFrame:
        raw = ingest.raw_ops(batch, pages)
        return stage.valid_ops_rows(raw).select(*stage.OPS_STAGE_COLUMNS, *OPS_ORDER)

    out = run_upsert_stream(records, store, table, stage.OPS_STAGE_KEY, OPS_ORDER, BY_MONTH, checkpoint, prepare)
    return out.select(*stage.OPS_STAGE_COLUMNS)


def retail_stream_upsert(spark: SparkSession, pages: DataFrame, store: TableStore, checkpoint: str,
                         table: str = "stream/retail_state_month_sector",
                         quarantine: str = "stream/retail_quarantine") -> DataFrame:
    """Keep staged retail current from a stream of landed pages; failed or unparseable
    pages are set aside in a quarantine table with their page_id and never applied."""

    def prepare(batch: DataFrame, _bid: int) -> DataFrame:
        parsed = batch.withColumn("_v", F.try_parse_json("body")).withColumn(
            "_data", F.expr("try_variant_get(_v, '$.response.data', 'array<variant>')")
        )
        bad = parsed.where((F.col("http_status") != 200) | F.col("_data").isNull()).select(
            "page_id", "request_id", "http_status", "fetched_at",
            F.when(F.col("http_status") != 200, F.lit("failed")).otherwise(F.lit("unparseable")).alias("reason"),
        )
        upsert_slices(store, quarantine, bad, ["page_id"], ["fetched_at"], "date_format(fetched_at, 'yyyy-MM')")
        raw = ingest.raw_retail(batch)
        return stage.valid_retail_rows(raw).select(*stage.RETAIL_STAGE_COLUMNS, *RETAIL_ORDER)

    out = run_upsert_stream(pages, store, table, stage.RETAIL_STAGE_KEY, RETAIL_ORDER, BY_MONTH, checkpoint, prepare)
    return out.select(*stage.RETAIL_STAGE_COLUMNS)


FACILITY_STREAM_COLUMNS = ["facility_id", "state", "status", "mw_high", "facility_size_sqft", "source_ref", "source_row_hash"]


def facility_stream_merge(spark: SparkSession, sheet: DataFrame, store: TableStore, checkpoint: str,
                          table: str = "stream/raw_facilities") -> DataFrame:
    """Merge facility export lines into the raw facility table as they land; the line
    last in (source_file, line_no) order wins per delivered facility id."""

    def prepare(batch: DataFrame, _bid: int) -> DataFrame:
        return ingest.raw_facilities(ingest.latest_facility_lines(batch), F.current_timestamp())

    out = run_upsert_stream(sheet, store, table, ["facility_id"], FACILITY_ORDER, BY_FACILITY, checkpoint, prepare)
    return out.select(*FACILITY_STREAM_COLUMNS)
