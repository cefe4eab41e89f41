"""Jobs that keep their tables: a second call changes nothing, and kept records replace the pages."""

import datetime as dt
import os

import pytest

from wattpanel.jobs import warehouse
from wattpanel.operators.quality import GateFailure
from wattpanel.sources.store import landing_store

PAGE = "page_id long, request_id long, offset int, length int, http_status int, fetched_at timestamp, body string"


def land(spark, folder, records):
    """One invented page with the given records as JSON text."""
    body = '{"response": {"total": 1, "data": [' + ", ".join(records) + "]}}"
    rows = [(1, 1, 0, 10, 200, dt.datetime(2025, 7, 1), body), (2, 1, 10, 10, 200, dt.datetime(2025, 7, 1), '{"response":')]
    spark.createDataFrame(rows, PAGE).write.mode("overwrite").parquet(f"{folder}/retail_pages.parquet")


def record(state, price):
    return f'{{"period": "2024-01", "stateid": "{state}", "sectorid": "RES", "price": {price}, "sales": 1, "customers": 1, "revenue": 1}}'


def test_retail_ingest_keeps_records_and_its_table(spark, tmp_path):
    folder = str(tmp_path)
    land(spark, folder, [record("TX", "12.50"), record("VA", '"9"')])
    first = warehouse.ingest_retail_pages(spark, folder).collect()
    assert sorted((r.stateid, r.price) for r in first) == [("TX", 12.5), ("VA", 9.0)]
    land(spark, folder, [record("TX", "1")])
    assert sorted(warehouse.ingest_retail_pages(spark, folder, parse=False).collect()) == sorted(first)
    assert [r.price for r in warehouse.ingest_retail_pages(spark, folder).collect()] == [1.0]
    assert [r.price for r in warehouse.ingest_retail_pages(spark, folder, parse=False).collect()] == [1.0]
    land(spark, folder, [])
    assert [r.price for r in warehouse.ingest_retail_pages(spark, folder).collect()] == [1.0]
    land(spark, folder, ['{"period": "2024-01", "stateid": "TX"}'])
    with pytest.raises(GateFailure, match="sectorid"):
        warehouse.ingest_retail_pages(spark, folder)
    root = landing_store(spark, "tables", folder).root
    reports = [f"{root}/runs/{run}/reports/rejected_retail_pages" for run in os.listdir(f"{root}/runs")]
    assert spark.read.option("header", True).csv(next(r for r in reports if os.path.exists(r))).select("page_id").first()[0] == "2"


def test_second_calls_change_nothing(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    for job in (warehouse.stage_facilities_reported, warehouse.state_exposure, warehouse.dim_state):
        assert sorted(job(spark, folder).collect(), key=str) == sorted(job(spark, folder).collect(), key=str)
