"""The whole study in one run: impute, refresh the warehouse, fit the model, test the effect."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattpanel.jobs.imputation import Imputation
from wattpanel.jobs.modeling import Model
from wattpanel.plans import diagnostics
from wattpanel.plans.impute import side_by_side
from wattpanel.plans.warehouse import STORED_TABLES, Warehouse
from wattpanel.sources.store import RunFolder, landing_store


def full_study_run(spark: SparkSession, landing: str) -> DataFrame:
    """Do data centers raise prices? One row with the sizes of all steps and the answer.

    A failed quality gate raises and leaves the stored tables as they were. Reports go to a run folder."""
    store = landing_store(spark, "study", landing)
    run = RunFolder(spark, store.root)
    warehouse = Warehouse(spark, landing, store=store)
    # The imputation publishes its run through a store object of its own, so the tables loaded meanwhile stay unpublished.
    with side_by_side(warehouse.facility_sheet, Imputation(spark, landing).record, [landing_store(spark, "study", landing)]) as imputed:
        loaded = warehouse.load_sources()
    imputed[0].get()
    panel = warehouse.refresh(run, loaded=loaded)
    model = Model(spark, landing, run, panel)
    run.report(model.table("two_way"), "panel_coefficients_two_way")
    run.report(model.covariance_sensitivity(), "covariance_sensitivity")
    run.json("residual_diagnostics.json", diagnostics.residual_summary(model.residuals).first().asDict())
    sources = store.read(STORED_TABLES["stage_facilities_reported"]).agg(
        F.count_if(F.col("mw_source") == "reported").alias("n_reported"), F.count_if(F.col("mw_source") == "imputed").alias("n_imputed"))
    # Both sides are single rows.
    return sources.withColumn("panel_rows", F.lit(panel.count()).cast("long")).join(model.effect_test()).select(
        "n_reported", "n_imputed", "panel_rows", "nobs", "states", "months", "beta", "std_err", "p_one_sided", "reject_h0")
