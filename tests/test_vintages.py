"""What changed in the panel since an earlier date."""

from datetime import date

from wattpanel.plans.vintages import panel_changes


def test_rows_are_added_revised_or_the_same(spark):
    schema = "state_code string, month_date date, res_price_cents_kwh double, res_sales_mkwh double, dc_mw_per_res_mkwh double"
    day = date(2024, 1, 1)
    then = [("A", day, 1.0, 2.0, None), ("B", day, 1.0, 2.0, 3.0), ("C", day, 1.0, None, 0.0), ("D", day, None, None, None)]
    now = [("A", day, 1.0 + 1e-12, 2.0, None), ("B", day, 1.0, 2.1, 3.0), ("C", day, 1.0, 5.0, 0.0), ("D", day, None, None, None), ("E", day, 1.0, 1.0, 1.0)]
    current = spark.createDataFrame(now, schema)
    got = panel_changes(spark.createDataFrame(then, schema), current).collect()
    assert {r.state_code: r.change for r in got} == {"A": "same", "B": "revised", "C": "revised", "D": "same", "E": "added"}
    assert {r.change for r in panel_changes(spark.createDataFrame([], schema), current).collect()} == {"added"}
