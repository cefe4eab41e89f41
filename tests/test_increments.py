"""Refreshes from new deliveries alone against a full rebuild, on landed deliveries."""

import datetime as dt

from wattpanel.plans.increments import BEST_FUEL, IncrementalWarehouse, changed_rows, refreshed_panel
from wattpanel.plans.warehouse import Warehouse
from wattpanel.sources.store import TableStore


def rounded(df):
    return sorted(tuple(float(f"{v:.9g}") if isinstance(v, float) else v for v in r) for r in df.collect())


def test_split_refreshes_equal_a_full_rebuild(spark, data_dir, tmp_path):
    landed = Warehouse(spark, f"{data_dir}/sf0.01")
    stored = IncrementalWarehouse(TableStore(spark, str(tmp_path)))
    assert stored.refresh(landed.as_known_on(dt.datetime(2025, 8, 15, tzinfo=dt.timezone.utc)))
    earlier = {n: stored.table(n) for n in ("stage_retail", BEST_FUEL, "state_exposure")}
    keys = {r.state_code: r.state_sk for r in stored.table("dim_state").collect()}
    assert stored.refresh(landed)
    assert keys.items() <= {r.state_code: r.state_sk for r in stored.table("dim_state").collect()}.items()
    assert rounded(stored.table("analysis_panel")) == rounded(landed.panel)
    flags = refreshed_panel(stored, earlier)
    assert flags.count() == landed.panel.count()
    assert flags.where("retail_changed").count() > 0 < flags.where("not retail_changed").count()

    before = stored.store._manifest()
    assert not stored.refresh(landed) and stored.store._manifest() == before


def test_changed_rows_are_new_gone_or_different(spark):
    schema = "k string, v double"
    before = spark.createDataFrame([("same", 1.0), ("close", 1.0), ("gone", 1.0), ("moved", 1.0), ("null", None), ("known", None)], schema)
    after = spark.createDataFrame([("same", 1.0), ("close", 1.0 + 1e-12), ("new", 1.0), ("moved", 1.1), ("null", None), ("known", 2.0)], schema)
    assert sorted(r.k for r in changed_rows(before, after, ["k"], ["v"]).collect()) == ["gone", "known", "moved", "new"]


def test_a_store_can_start_with_facilities_alone(spark, data_dir, tmp_path):
    landed = Warehouse(spark, f"{data_dir}/sf0.001").as_known_on(dt.datetime(2025, 10, 1, tzinfo=dt.timezone.utc))
    landed.__dict__["retail_pages"] = landed.retail_pages.limit(0)
    stored = IncrementalWarehouse(TableStore(spark, str(tmp_path)))
    assert stored.refresh(landed) and stored.table("analysis_panel").count() == 0 < stored.table("state_exposure").count()
