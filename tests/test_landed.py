"""Laws checked on the smallest landed tables."""

import os
import re

from pyspark.sql import functions as F

from wattpanel.jobs import sources, warehouse
from wattpanel.operators.merge import upsert
from wattpanel.plans.stage import RETAIL_STAGE_KEY


def test_no_api_key_survives_redaction(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    keys = {
        m for (u,) in spark.read.parquet(f"{folder}/ops_pages.parquet").select("request_url").collect()
        for m in re.findall(r"api_key=([^&]*)", u) if m
    }
    refs = [r.source_ref for r in sources.lineage_redaction(spark, folder).collect()]
    assert keys and not any(k in ref for k in keys for ref in refs)


def test_stage_upsert_idempotent_and_panel_keys_unique(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    staged = warehouse.stage_retail(spark, folder)
    again = upsert(staged, staged, RETAIL_STAGE_KEY)
    assert staged.exceptAll(again).count() == 0 and again.exceptAll(staged).count() == 0
    panel = warehouse.analysis_panel(spark, folder)
    assert panel.groupBy("state_code", "month_date").count().where(F.col("count") > 1).count() == 0
    no_sales = F.col("res_sales_mkwh").isNull() | (F.col("res_sales_mkwh") == 0)
    assert panel.where(no_sales != F.col("dc_mw_per_res_mkwh").isNull()).count() == 0


def test_single_shuffle_stage_equals_two_step(spark, data_dir):
    from wattpanel.plans import ingest, stage
    from wattpanel.sources.landing import read_landed

    folder = os.path.join(data_dir, "sf0.001")
    records, pages = read_landed(spark, folder, "ops_records"), read_landed(spark, folder, "ops_pages")
    two_step = stage.stage_ops(ingest.raw_ops(records, pages))
    direct = stage.stage_ops_from_delivered(records, pages)
    assert two_step.exceptAll(direct).count() == 0 and direct.exceptAll(two_step).count() == 0
