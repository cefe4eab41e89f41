"""Versions of operations figures, and profiles from monthly summaries."""

import datetime as dt

import numpy as np

from wattpanel.plans.history import as_of, ops_version_history
from wattpanel.plans.measure_profiles import MEASURES, measure_profiles, refresh_summaries
from wattpanel.plans.stage import OPS_STAGE_COLUMNS, stage_ops_from_delivered
from wattpanel.sources.store import TableStore

RECORD = ("page_id long, row_no int, location string, period string, sectorid string, fueltypeid string, fuel_type_description string, "
          "generation string, cost string, cost_units string, consumption_for_eg_btu string, total_consumption_btu string")
STAGED = ("state_code string, month_date date, ops_sector_id string, fuel_code string, fuel_name string, generation_thousand_mwh double, "
          "cost double, cost_units string, consumption_for_eg_btu double, total_consumption_btu double")


def day(n):
    return dt.datetime(2025, 1, n)


def test_versions_tell_the_table_at_any_time(spark):
    def record(page, row, generation, sector="1", location="TX"):
        return page, row, location, "2024-01", sector, "NG", "gas", generation, None, None, None, None

    records = spark.createDataFrame([
        record(1, 1, "5"), record(2, 1, "5.0"), record(3, 1, "7"), record(3, 2, "8"), record(4, 1, None), record(5, 1, "5"),
        record(1, 2, "1", sector=" "), record(6, 1, "9"), record(2, 2, "3", location="Texas")], RECORD)
    pages = spark.createDataFrame(
        [(1, 1, 200, day(1)), (2, 1, 200, day(2)), (3, 1, 200, day(3)), (4, 1, 200, day(4)), (5, 1, 200, day(5)), (6, 1, 500, day(6))],
        "page_id long, request_id long, http_status int, fetched_at timestamp")
    history = ops_version_history(records, pages)
    rows = sorted((r.version, r.valid_from, r.valid_to, r.generation_thousand_mwh) for r in history.where("ops_sector_id = '1'").collect())
    assert rows == [(1, day(1), day(3), 5.0), (2, day(3), day(4), 8.0), (3, day(4), day(5), None), (4, day(5), None, 5.0)]
    assert [(r.version, r.valid_to) for r in history.where("ops_sector_id is null").collect()] == [(1, None)]
    for moment in (day(2), day(4)):
        known = stage_ops_from_delivered(records, pages.where(pages.fetched_at <= moment)).select(*OPS_STAGE_COLUMNS)
        assert sorted(as_of(history, moment).collect(), key=str) == sorted(known.collect(), key=str)


def test_profiles_merge_and_only_changed_months_are_read(spark, tmp_path):
    rng = np.random.default_rng(1)
    rows = [("TX", dt.date(2023 + m // 12, m % 12 + 1, 1), "1", f"F{i}", None, None if i % 9 == 0 else float(rng.lognormal()), None, None, 1.0, float(i))
            for m in (0, 3, 12) for i in range(900)]
    store = TableStore(spark, str(tmp_path))
    summaries, new = refresh_summaries(store, spark.createDataFrame(rows, STAGED))
    got = {(r.measure, r.span, r.span_start): r for r in measure_profiles(summaries).collect()}
    assert new == 3 and len(got) == len(MEASURES) * (3 + 2 + 1)
    for span, start, kept in (("month", dt.date(2023, 4, 1), rows[900:1800]), ("year", dt.date(2023, 1, 1), rows[:1800]), ("all", dt.date(2023, 1, 1), rows)):
        values, r = np.array([x[5] for x in kept if x[5] is not None]), got["generation_thousand_mwh", span, start]
        assert (r.n, r.n_missing, r.min_value, r.max_value) == (len(values), len(kept) - len(values), values.min(), values.max())
        for q, x in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.99, r.p99)):
            assert x in values and abs((values <= x).sum() - q * len(values)) <= 0.01 * len(values) + 1
        assert got["cost", span, start].n == 0 and got["cost", span, start].p50 is None
    rows[0] = (*rows[0][:9], -5.0)
    summaries, new = refresh_summaries(store, spark.createDataFrame(rows, STAGED))
    assert new == 1 and summaries.where("measure = 'total_consumption_btu'").agg({"min_value": "min"}).first()[0] == -5.0
    assert refresh_summaries(store, spark.createDataFrame(rows, STAGED))[1] == 0
