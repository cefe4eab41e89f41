"""Imputation jobs: features, size classes, median fallback, cross-validated candidates,
capped refit, the audited run, and the facility stage and panel that use it."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from wattpanel.plans import impute as M
from wattpanel.plans import impute_exports as H
from wattpanel.plans.warehouse import Warehouse
from wattpanel.sources.landing import read_landed
from wattpanel.sources.store import RunFolder, TableStore, landing_store, materialize, store_root

#: The most boosting rounds that a candidate may take, as a session setting.
ROUNDS_CONF = "spark.wattpanel.imputation.rounds"


def candidates(spark: SparkSession) -> list[M.Candidate]:
    rounds = spark.conf.get(ROUNDS_CONF, None)
    return M.default_candidates(int(rounds), int(rounds)) if rounds else M.default_candidates()


class Imputation:
    """One imputation job over a landing folder; every step is computed once."""

    def __init__(self, spark: SparkSession, landing: str, chosen_from: list[M.Candidate] | None = None):
        self.spark = spark
        self.warehouse = Warehouse(spark, landing)
        self.candidates = chosen_from or candidates(spark)

    @cached_property
    def features(self) -> DataFrame:
        return materialize(M.feature_frame(self.warehouse.facility_lines), "features")

    @cached_property
    def oof(self) -> DataFrame:
        return M.out_of_fold(self.features, self.candidates)

    @cached_property
    def selection(self) -> DataFrame:
        return M.select_model(self.oof, [c.name for c in self.candidates])

    @cached_property
    def chosen(self) -> M.Candidate:
        name = self.selection.where("selected").first()["candidate"]
        return next(c for c in self.candidates if c.name == name)

    @cached_property
    def run(self) -> M.ImputationRun:
        return M.impute_facility_mw(self.warehouse.facility_lines, self.warehouse.raw_facilities, self.candidates)

    def record(self, store: TableStore) -> tuple[DataFrame, DataFrame]:
        """Append the run as the single current run, with its results."""
        return M.record_run(store, self.run)


def facility_feature_coercion(spark: SparkSession, landing: str) -> DataFrame:
    """Model feature frame of operating facilities."""
    feats = M.feature_frame(Warehouse(spark, landing).facility_lines)
    return feats.select("facility_id", *M.NUM_FEATURES, *M.CAT_FEATURES)


def facility_size_rank(spark: SparkSession, landing: str) -> DataFrame:
    """Derived size class per raw facility, reconciled with the source's rank."""
    return M.size_rank(Warehouse(spark, landing).raw_facilities)


def group_median_fill(spark: SparkSession, landing: str) -> DataFrame:
    """Size-class median capacity for operating facilities without one."""
    return M.group_median_fill(Warehouse(spark, landing).raw_facilities)


def imputer_out_of_fold(spark: SparkSession, landing: str) -> DataFrame:
    """Five-fold out-of-fold predictions of both candidates."""
    return Imputation(spark, landing).oof


def imputer_model_selection(spark: SparkSession, landing: str) -> DataFrame:
    """Pooled out-of-fold scores per candidate and the selected one."""
    return Imputation(spark, landing).selection


def impute_capped(spark: SparkSession, landing: str) -> DataFrame:
    """The selected candidate refit on all known rows, predictions capped."""
    job = Imputation(spark, landing)
    return M.impute_capped(job.features, M.tuned(job.chosen, M.training_rows(job.features)))


def impute_facility_mw(spark: SparkSession, landing: str) -> DataFrame:
    """Imputed capacity of every operating facility lacking a positive reported MW."""
    return Imputation(spark, landing).run.output


def _fresh_store(spark: SparkSession) -> TableStore:
    import uuid

    return TableStore(spark, f"{store_root(spark).rstrip('/')}/imputation-{uuid.uuid4().hex[:10]}")


def record_imputation_run(spark: SparkSession, landing: str) -> DataFrame:
    """The run table after recording one imputation run in an empty store."""
    runs, _ = Imputation(spark, landing).record(_fresh_store(spark))
    return runs


def stage_facilities_imputed(spark: SparkSession, landing: str) -> DataFrame:
    """The facility stage after merging the current run's imputed values."""
    runs, results = Imputation(spark, landing).record(_fresh_store(spark))
    w = Warehouse(spark, landing, runs=runs, results=results)
    return w.facilities.select(
        "facility_id", "state_code", "mw_reported", "mw_imputed", "mw_final", "mw_source", "imputation_model"
    )


def analysis_panel_with_imputation(spark: SparkSession, landing: str) -> DataFrame:
    """The analysis panel with exposure rebuilt after the imputed merge."""
    runs, results = Imputation(spark, landing).record(_fresh_store(spark))
    w = Warehouse(spark, landing, runs=runs, results=results)
    return w.panel.select(
        "state_code", "month_date", "res_price_cents_kwh", "res_sales_mkwh", "dc_count", "total_mw",
        "total_sqft", "avg_mw", "mw_per_100k_sqft", "fuel_cost_proxy", "dc_mw_per_res_mkwh",
    )


def imputation_holdout_accuracy(spark: SparkSession, landing: str) -> DataFrame:
    """Errors of the imputer on facilities whose capacity a later export tells."""
    return H.holdout_accuracy(read_landed(spark, landing, "facility_sheet"), candidates(spark), RunFolder(spark))


def imputation_run_history(spark: SparkSession, landing: str) -> DataFrame:
    """One stored imputation run per facility export; a later call adds runs for new exports alone."""
    store = landing_store(spark, "imputation-history", landing)
    return H.run_history(read_landed(spark, landing, "facility_sheet"), store, candidates(spark))
