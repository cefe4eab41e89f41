"""The order of the study's steps, with steps that only write small made-up tables."""

from threading import Event

import pytest

from wattpanel.jobs import study
from wattpanel.plans.impute import RUNS_TABLE

WAIT_S = 30


class Refreshed(Exception):
    """Ends the study once the warehouse would be refreshed."""


def test_sources_load_while_capacity_is_imputed(spark, tmp_path, monkeypatch):
    spark.range(1).write.parquet(f"{tmp_path}/facility_sheet.parquet")
    loading, recorded = Event(), Event()

    class Imputation:
        def __init__(self, *args):
            pass

        def record(self, store):
            assert loading.wait(WAIT_S), "nothing loads beside the imputation"
            store.write(spark.range(2), RUNS_TABLE, publish=False)
            store.publish()
            recorded.set()

    def load_sources(warehouse):
        warehouse.store.write(spark.range(3), "raw/facilities", publish=False)
        loading.set()
        assert recorded.wait(WAIT_S)
        return {"raw_facilities": spark.range(3)}

    def refresh(warehouse, run, loaded):
        assert list(loaded) == ["raw_facilities"]
        assert warehouse.store.read(RUNS_TABLE).count() == 2
        assert warehouse.store.read("raw/facilities") is None, "published before the gates"
        raise Refreshed

    monkeypatch.setattr(study, "Imputation", Imputation)
    monkeypatch.setattr(study.Warehouse, "load_sources", load_sources, raising=False)
    monkeypatch.setattr(study.Warehouse, "refresh", refresh)
    with pytest.raises(Refreshed):
        study.full_study_run(spark, str(tmp_path))
