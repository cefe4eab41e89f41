"""Streaming jobs: landed tables read as file streams and upserted until caught up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattpanel.sources.landing import read_landed
from wattpanel.sources.store import TableStore, landing_store
from wattpanel.streaming import upserts


#: Every batch rewrites the months that it touches, so batches should hold many files.
FILES_PER_BATCH = 1000


def _stream(spark: SparkSession, landing: str, name: str) -> DataFrame:
    """Files of one landed table as they appear (up to FILES_PER_BATCH at a time).

    The brackets make the path a pattern, which may fit one Parquet file or a folder of them."""
    schema = read_landed(spark, landing, name).schema
    path = f"{landing.rstrip('/')}/{name}.[p]arquet"
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", FILES_PER_BATCH).parquet(path)


def _store(spark: SparkSession, landing: str, name: str) -> tuple[TableStore, str]:
    """One store and one checkpoint per landing folder, so that a later call goes on where the last one stopped."""
    store = landing_store(spark, name, landing)
    return store, f"{store.root}/_progress"


def ops_stream_upsert(spark: SparkSession, landing: str) -> DataFrame:
    """Staged operations kept current from the operations record stream."""
    store, ck = _store(spark, landing, "ops-stream")
    return upserts.ops_stream_upsert(spark, _stream(spark, landing, "ops_records"), read_landed(spark, landing, "ops_pages"), store, ck)


def retail_stream_upsert(spark: SparkSession, landing: str) -> DataFrame:
    """Staged retail kept current from the retail page stream."""
    store, ck = _store(spark, landing, "retail-stream")
    return upserts.retail_stream_upsert(spark, _stream(spark, landing, "retail_pages"), store, ck)


def facility_stream_merge(spark: SparkSession, landing: str) -> DataFrame:
    """Raw facilities kept current from the export line stream."""
    store, ck = _store(spark, landing, "facility-stream")
    return upserts.facility_stream_merge(spark, _stream(spark, landing, "facility_sheet"), store, ck)
