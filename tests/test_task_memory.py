"""Large scans are dealt by key before they are sorted, so no task sorts a whole file split."""

from pyspark.sql import functions as F

from wattpanel.plans.ingest import good_pages, latest_facility_lines, raw_ops, raw_retail
from wattpanel.plans.stage import stage_ops

TIMES = "fetched_at timestamp, page_id long"
TEXT = ", ".join(f"{c} string" for c in (
    "period", "location", "sectorid", "fueltypeid", "state_description", "sector_description", "fuel_type_description", "generation",
    "cost", "consumption_for_eg", "consumption_for_eg_btu", "total_consumption", "total_consumption_btu", "cost_units"))


def sorts_before_shuffle(df) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return "Sort" in plan[plan.rindex("Exchange hashpartitioning"):]


def test_operations_records(spark):
    records = spark.createDataFrame([], f"{TEXT}, page_id long, row_no int")
    pages = spark.createDataFrame([], f"{TIMES}, http_status int, request_id string, request_url string")
    assert not sorts_before_shuffle(raw_ops(records, F.broadcast(pages)))


def test_staged_operations(spark):
    raw = spark.createDataFrame([], f"{TEXT}, {TIMES}, row_no int").selectExpr("*", "fuel_type_description as fueltypedescription")
    assert not sorts_before_shuffle(stage_ops(raw))


def test_retail_pages(spark):
    pages = spark.createDataFrame([], f"{TIMES}, http_status int, request_id string, body string")
    assert not sorts_before_shuffle(good_pages(pages))
    assert not sorts_before_shuffle(raw_retail(pages))


def test_facility_exports(spark):
    lines = spark.createDataFrame([], "facility_id string, source_file string, line_no int")
    assert not sorts_before_shuffle(latest_facility_lines(lines))
