"""Fuel controls, facility merge and exposure on hand-built staged rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wattpanel.plans import stage

MONTH = dt.date(2024, 1, 1)
OPS_SCHEMA = (
    "state_code string, month_date date, ops_sector_id string, fuel_code string, fuel_name string, "
    "generation_thousand_mwh double, cost double"
)


def staged_ops(spark):
    rows = [
        ("VA", "1", "ALL", "all fuels", 100.0, None),
        ("VA", "1", "C1", "all coal products", 30.0, 2.0),
        ("VA", "1", "C2", "bituminous coal", 20.0, 9.0),
        ("VA", "1", "NG", "natural gas", 50.0, 3.0),
        ("VA", "2", "NG", "natural gas", 999.0, 99.0),
        ("VA", "1", "W", "wind", 5.0, None),
        ("VA", "1", "S", "solar", 10.0, None),
        ("TX", "1", "ALL", "all fuels", 50.0, None),
        ("TX", "1", "C1", "all coal products", 20.0, 4.0),
        ("TX", "1", "NG", "natural gas", 60.0, 5.0),
        ("TX", "1", "N", "nuclear", -1.0, None),
        ("DC", "1", "ALL", "all fuels", None, None),
    ]
    return spark.createDataFrame([(s, MONTH, sec, c, n, g, cost) for s, sec, c, n, g, cost in rows], OPS_SCHEMA)


def test_controls_fixture(spark):
    best = stage.best_fuel_rows(staged_ops(spark))
    got = {r.state_code: r for r in stage.state_month_controls(best).collect()}
    va, tx, dc = got["VA"], got["TX"], got["DC"]
    assert va.generation_mwh_total == pytest.approx(100000)
    assert (va.share_coal, va.share_gas, va.share_nuclear, va.share_renew) == pytest.approx((0.3, 0.5, 0.0, 0.1))
    assert va.fuel_cost_proxy == pytest.approx(-0.8)
    assert tx.generation_mwh_total == pytest.approx(80000)
    assert (tx.share_coal, tx.share_gas, tx.share_nuclear, tx.share_renew) == pytest.approx((0.25, 0.75, 0.0, 0.0))
    assert tx.fuel_cost_proxy == pytest.approx(1.0)
    assert dc.generation_mwh_total == 0
    assert (dc.share_coal, dc.share_gas, dc.share_nuclear, dc.share_renew) == (None, None, None, None)
    assert dc.fuel_cost_proxy == 0


def test_best_row_is_not_a_sum(spark):
    best = {(r.state_code, r.fuel_group): r for r in stage.best_fuel_rows(staged_ops(spark)).collect()}
    assert best[("VA", "coal")].fuel_code == "C1" and best[("VA", "coal")].cost == 2.0
    assert best[("VA", "renew")].generation_mwh == pytest.approx(10000)


RAW_FAC = (
    "facility_id string, name string, county string, city string, status string, status_detail string, "
    "sizerank string, state string, sizerank_numeric int, lat double, long double, facility_size_sqft double, "
    "mw_high double, source_file string, line_no int"
)


def raw_fac(spark, rows):
    full = [(i, "n", None, None, st, None, None, s, 1, 0.0, 0.0, sq, mw, "f1.csv", ln) for i, st, s, mw, sq, ln in rows]
    return spark.createDataFrame(full, RAW_FAC)


def test_reported_merge_and_exposure(spark):
    clock = F.lit(dt.datetime(2025, 1, 1)).cast("timestamp")
    raw = raw_fac(spark, [
        ("a", " Operating ", "va", 40.0, 1000.0, 1),
        ("b", "operating", "VA", 0.0, None, 2),
        ("c", "Proposed", "VA", 9.0, None, 3),
        ("d", "operating", "XX1", 9.0, None, 4),
        ("e", "operating", "VA", None, None, 5),
        (" a", "operating", "VA", 41.0, 1000.0, 6),
    ])
    staged = stage.stage_facilities_reported(raw, None, clock)
    got = {r.facility_id: r for r in staged.collect()}
    assert set(got) == {"a", "b"}
    assert got["a"].mw_final == 41.0 and got["b"].mw_source == "reported"
    stored = staged.withColumn("mw_imputed", F.lit(12.0)).withColumn("imputation_model", F.lit("B(?)"))
    again = {r.facility_id: r for r in stage.stage_facilities_reported(raw, stored, clock).collect()}
    assert again["a"].mw_imputed == 12.0 and again["a"].imputation_model is None
    exp = stage.state_exposure(staged).first()
    assert (exp.state_code, exp.dc_count, exp.total_mw, exp.total_sqft) == ("VA", 2, 41.0, 1000.0)
    assert exp.mw_per_100k_sqft == pytest.approx(41.0 / 1000.0 * 100000)


def test_json_numbers_keep_their_text(spark):
    from wattpanel.plans.ingest import quoted_numbers

    rows = [('{"a": [10.0, -0.10, 1e3], "b\\"7": "12.50 x", "c":12.50}',), ("7",)]
    got = [r[0] for r in spark.createDataFrame(rows, "body string").select(quoted_numbers("body")).collect()]
    assert got == ['{"a": ["10.0", "-0.10", "1e3"], "b\\"7": "12.50 x", "c":"12.50"}', '"7"']


def test_numbers_beyond_a_double_are_null(spark):
    from wattpanel.functions.coerce import strict_number

    assert spark.createDataFrame([("1e999",)], "x string").select(strict_number("x")).first()[0] is None


def test_later_line_without_capacity_keeps_the_reported_one(spark):
    from wattpanel.plans.impute import stage_facilities_imputed

    raw = raw_fac(spark, [("a", "operating", "VA", 40.0, None, 1), (" a", "operating", "VA", None, None, 2), ("b ", "operating", "VA", None, None, 3)])
    staged = stage.stage_facilities_reported(raw)
    assert [(r.facility_id, r.mw_final) for r in staged.collect()] == [("a", 40.0)]
    runs = spark.createDataFrame([("r1", True, "m", "{}")], "run_id string, is_current boolean, algorithm string, params string")
    results = spark.createDataFrame([("r1", i, mw) for i, mw in ((" a", 7.0), ("b ", 8.0), ("b", 9.0))], "run_id string, facility_id string, mw_imputed double")
    got = {r.facility_id: r.mw_final for r in stage_facilities_imputed(raw, staged, runs, results).collect()}
    assert got == {"a": 40.0, "b": 8.0}
