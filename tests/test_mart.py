"""Dimensions and facts read back by their natural keys."""

from datetime import date

from wattpanel.plans import mart

JAN = date(2024, 1, 1)


def test_sector_names_come_from_the_source_then_the_labels_then_the_store(spark):
    staged = spark.createDataFrame([("RES",), ("COM",), ("XX",)], "sector_code string")
    raw = spark.createDataFrame([("res ", "a"), ("RES", "b"), ("COM", None)], "sectorid string, sectorname string")
    stored = spark.createDataFrame([(7, "XX", "kept")], "sector_sk int, sector_code string, sector_name string")
    got = {r.sector_code: (r.sector_sk, r.sector_name) for r in mart.dim_retail_sector(staged, raw, stored).collect()}
    assert got["RES"][1] == "b" and got["COM"][1] == mart.SECTOR_LABELS["COM"] and got["XX"] == (7, "kept")
    assert {got["RES"][0], got["COM"][0]} == {8, 9}


def test_facts_keep_stored_rows_and_drop_unknown_keys(spark):
    states = spark.createDataFrame([(1, "TX"), (2, "VA")], "state_sk int, state_code string")
    months = spark.createDataFrame([(5, JAN)], "month_sk int, month_date date")
    sectors = spark.createDataFrame([(3, "RES")], "sector_sk int, sector_code string")
    retail = spark.createDataFrame(
        [("VA", JAN, "RES", 1.0, 2.0, 3.0, 4.0), ("ZZ", JAN, "RES", 1.0, 2.0, 3.0, 4.0), ("VA", JAN, "IND", 1.0, 2.0, 3.0, 4.0)],
        "state_code string, month_date date, sector_code string, customers double, price_cents_kwh double, revenue_musd double, sales_mkwh double")
    assert [tuple(r) for r in mart.fact_retail_price(retail, states, months, sectors).collect()] == [(2, 5, 3, 1.0, 2.0, 3.0, 4.0)]

    exposure = "state_code string, dc_count int, total_mw double, total_sqft double, avg_mw double, mw_per_100k_sqft double"
    first = mart.fact_dc_state(spark.createDataFrame([("TX", 1, 5.0, None, 5.0, None)], exposure), states)
    second = mart.fact_dc_state(spark.createDataFrame([("VA", 2, 8.0, None, 4.0, None)], exposure), states, first)
    assert {r.state_sk: r.total_mw for r in second.collect()} == {1: 5.0, 2: 8.0}

    fuels = mart.dim_fuel(spark)
    assert fuels.count() == 5 and sorted(mart.dim_fuel(spark, fuels).collect()) == sorted(fuels.collect())
