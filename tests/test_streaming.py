"""Streaming upserts converge to the batch result whatever the arrival order, and a
restart from the checkpoint neither loses nor double-applies records."""

import os
import tempfile

from pyspark.sql import functions as F

from wattpanel.plans import ingest, stage
from wattpanel.sources.landing import read_landed
from wattpanel.sources.store import TableStore
from wattpanel.streaming import upserts


def test_ops_stream_any_order_and_restart(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    records, pages = read_landed(spark, folder, "ops_records"), read_landed(spark, folder, "ops_pages")
    expected = stage.stage_ops(ingest.raw_ops(records, pages))

    landing = tempfile.mkdtemp(prefix="stream-landing-")
    # Newest pages first, so older records arrive late; every group also repeats a slice.
    parts = records.withColumn("_g", F.pmod(F.col("row_no"), F.lit(3)))
    order = [2, 0, 1]
    root = tempfile.mkdtemp(prefix="stream-store-")
    store = TableStore(spark, root)
    ck = os.path.join(root, "_ck")
    for step, g in enumerate(order):
        chunk = parts.where(F.col("_g") == g).drop("_g")
        chunk.orderBy(F.desc("page_id")).write.parquet(os.path.join(landing, f"ops_records_{step}_a.parquet"))
        chunk.limit(25).write.parquet(os.path.join(landing, f"ops_records_{step}_b.parquet"))
        stream = (spark.readStream.schema(records.schema).option("maxFilesPerTrigger", 1)
                  .option("recursiveFileLookup", True).parquet(landing))
        got = upserts.ops_stream_upsert(spark, stream, pages, store, ck)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_retail_stream_quarantines_bad_pages(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    pages = read_landed(spark, folder, "retail_pages")
    expected = stage.stage_retail(ingest.raw_retail(pages))
    # An invented page with a cut-off body, landed with status 200.
    broken = pages.limit(1).withColumn("page_id", F.lit(-1).cast("long")).withColumn(
        "http_status", F.lit(200)
    ).withColumn("body", F.lit('{"response": {"total": 3, "data": [{"period": "2024'))
    landing = tempfile.mkdtemp(prefix="retail-landing-")
    pages.orderBy(F.desc("fetched_at")).write.parquet(os.path.join(landing, "retail_pages_a.parquet"))
    broken.write.parquet(os.path.join(landing, "retail_pages_b.parquet"))
    root = tempfile.mkdtemp(prefix="retail-store-")
    store = TableStore(spark, root)
    stream = (spark.readStream.schema(pages.schema).option("maxFilesPerTrigger", 1)
              .option("recursiveFileLookup", True).parquet(landing))
    got = upserts.retail_stream_upsert(spark, stream, store, os.path.join(root, "_ck"))
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    quarantined = {r.page_id: r.reason for r in store.read("stream/retail_quarantine").collect()}
    failed = {r.page_id for r in pages.where("http_status <> 200").collect()}
    assert quarantined[-1] == "unparseable" and failed <= set(quarantined)


def test_jobs_read_files_and_folders_and_resume(spark, data_dir, tmp_path):
    from wattpanel.jobs import streaming, warehouse

    spark.read.parquet(f"{data_dir}/sf0.001/retail_pages.parquet").repartition(2).write.parquet(f"{tmp_path}/retail_pages.parquet")
    want = warehouse.stage_retail(spark, str(tmp_path)).count()
    assert want > 0
    assert streaming.retail_stream_upsert(spark, str(tmp_path)).count() == want
    assert streaming.retail_stream_upsert(spark, str(tmp_path)).count() == want
    assert streaming.retail_stream_upsert(spark, f"{data_dir}/sf0.001").count() == want
