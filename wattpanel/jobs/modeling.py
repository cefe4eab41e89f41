"""Model jobs: features, estimation sample, absorption, the two-way model, covariance
choices, effect test, fit statistics and residual diagnostics."""

from __future__ import annotations

import math
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattpanel.functions.coerce import finite_or_null
from wattpanel.operators.stats import scalar_quantiles, summarize, winsorize
from wattpanel.plans import diagnostics as D
from wattpanel.plans import openings
from wattpanel.plans import regression as R
from wattpanel.plans import sector_gap as G
from wattpanel.plans import sensitivity as S
from wattpanel.plans.bootstrap import wild_cluster_test
from wattpanel.plans.warehouse import Warehouse
from wattpanel.sources.landing import read_landed
from wattpanel.sources.store import RunFolder, materialize

COVARIANCE_SPECS = [
    ("robust", "robust"),
    ("clustered_entity", "entity"),
    ("clustered_entity_time", "two_way"),
    ("kernel_bartlett_bw6", "kernel"),
]


class Model:
    """The primary model over a landing folder, fitted once and reused by every job.

    The estimation sample is snapshotted to the run folder and read back, so the model's
    several passes start from a small stored table instead of the whole warehouse plan."""

    def __init__(self, spark: SparkSession, landing: str, run: RunFolder | None = None, panel: DataFrame | None = None):
        self.spark = spark
        self.panel = Warehouse(spark, landing).panel if panel is None else panel
        self.run = run or RunFolder(spark)
        self._covariances: dict[str, np.ndarray] = {}

    @cached_property
    def sample(self) -> DataFrame:
        panel = materialize(self.panel, "panel")
        df = R.regression_sample(panel)
        path = self.run.snapshot(df, "regression_sample")
        sample = self.spark.read.parquet(path)
        R.require_within_variation(sample)
        return sample

    @cached_property
    def absorbed(self) -> DataFrame:
        return R.absorb_two_way(self.sample, ["y", *R.REGRESSORS])

    @cached_property
    def fit(self) -> R.PanelFit:
        return R.fit_two_way(self.absorbed, "y", R.REGRESSORS)

    def cov(self, kind: str) -> np.ndarray:
        if kind not in self._covariances:
            self._covariances[kind] = R.covariance(self.fit, kind)
        return self._covariances[kind]

    def table(self, kind: str) -> DataFrame:
        return R.coefficient_table(self.spark, self.fit, self.cov(kind))

    @cached_property
    def residuals(self) -> DataFrame:
        return R.fitted_residuals(self.fit)

    def covariance_sensitivity(self) -> DataFrame:
        """The exposure coefficient under four covariance choices, from one fit."""
        fit = self.fit
        rows = []
        j = fit.params.index("exposure_w") if "exposure_w" in fit.params else None
        for spec, kind in COVARIANCE_SPECS:
            beta = float(fit.coef[j]) if j is not None else None
            try:
                if j is None:
                    raise R.RegressionError("exposure_w was absorbed")
                coef = R.coefficient_rows(fit, self.cov(kind))[j]
                if coef[2] is None:
                    raise R.RegressionError("negative variance")
                rows.append((spec, beta, coef[2], coef[4], fit.n, None))
            except Exception as exc:
                rows.append((spec, beta, None, None, fit.n, f"{type(exc).__name__}: {exc}"))
        return self.spark.createDataFrame(rows, "spec string, beta double, std_err double, p_value double, nobs bigint, error string")

    def effect_test(self, alpha: float = 0.05) -> DataFrame:
        """One-sided test that exposure raises prices, scaled by an interquartile move;
        also written to the run folder."""
        row = [r for r in R.coefficient_rows(self.fit, self.cov("two_way")) if r[0] == "exposure_w"]
        if not row:
            raise R.RegressionError("exposure_w was absorbed")
        _, beta, se, t, p, lo, hi = row[0]
        p1 = None if p is None else p / 2 if beta >= 0 else 1 - p / 2
        q = scalar_quantiles(self.sample, "exposure_w", {"p25": 0.25, "p75": 0.75})
        dx = q["p75"] - q["p25"]
        counts = self.sample.agg(F.count(F.lit(1)), F.count_distinct("state_code"), F.count_distinct("month_date")).first()
        result = {
            "beta": beta, "std_err": se, "t_stat": t, "p_two_sided": p, "p_one_sided": p1,
            "reject_h0": None if p1 is None else bool(beta > 0 and p1 < alpha), "exposure_p25": q["p25"], "exposure_p75": q["p75"],
            "delta_x": dx, "delta_price": beta * dx, "delta_ci_low": None if lo is None else lo * dx, "delta_ci_high": None if hi is None else hi * dx,
            "nobs": int(counts[0]), "states": int(counts[1]), "months": int(counts[2]),
        }
        self.run.json("hypothesis_test.json", result)
        schema = (
            "beta double, std_err double, t_stat double, p_two_sided double, p_one_sided double, reject_h0 boolean, "
            "exposure_p25 double, exposure_p75 double, delta_x double, delta_price double, delta_ci_low double, "
            "delta_ci_high double, nobs bigint, states bigint, months bigint"
        )
        return self.spark.createDataFrame([tuple(result.values())], schema)


def model_features(spark: SparkSession, landing: str) -> DataFrame:
    """ln(1 + generation) and the data-center flag per panel row."""
    return R.model_features(Warehouse(spark, landing).panel).select(
        "state_code", "month_date", "ln_generation_mwh_total", "has_dc_state"
    )


def winsorized_exposure(spark: SparkSession, landing: str) -> DataFrame:
    """Exposure clipped to its exact 1st and 99th percentiles among rows with a price."""
    return R.winsorized_exposure(Warehouse(spark, landing).panel).select(
        "state_code", "month_date", "dc_mw_per_res_mkwh", "exposure_w"
    )


def approx_winsorize(spark: SparkSession, landing: str, accuracy: int = 100000) -> DataFrame:
    """Exposure clipped to approximate 1st and 99th percentiles (mergeable sketches)."""
    panel = Warehouse(spark, landing).panel
    rows = panel.where(finite_or_null("res_price_cents_kwh").isNotNull())
    q = rows.agg(F.percentile_approx(R.EXPOSURE, [0.01, 0.99], accuracy)).first()[0]
    x = F.col(R.EXPOSURE)
    if q is None:
        return rows.select("state_code", "month_date", x.alias("exposure_w"))
    return rows.select("state_code", "month_date", F.when(x.isNotNull(), F.least(F.greatest(x, F.lit(q[0])), F.lit(q[1]))).alias("exposure_w"))


def regression_sample(spark: SparkSession, landing: str) -> DataFrame:
    """The estimation sample, snapshotted to the run folder."""
    return Model(spark, landing).sample.select(*R.SAMPLE_COLUMNS)


def within_variation_check(spark: SparkSession, landing: str) -> DataFrame:
    """Per state: rows, exposure standard deviation and whether it varies."""
    panel = Warehouse(spark, landing).panel
    sample = panel.join(R.regression_sample(panel).select(R.ENTITY, R.TIME), [R.ENTITY, R.TIME], "left_semi")
    out = R.within_variation(sample, R.EXPOSURE)
    if out.where("varies").isEmpty():
        raise R.RegressionError("exposure varies within no state")
    return out


TABLE_ONE_VARIABLES = [
    "res_price_cents_kwh", "dc_mw_per_res_mkwh", "ln_generation_mwh_total", "share_coal", "share_gas",
    "share_nuclear", "fuel_cost_proxy",
]
TABLE_ONE_GROUPS = ["Overall", "No DC in state", "Has DC in state"]


def table_one(spark: SparkSession, landing: str) -> DataFrame:
    """Descriptive statistics overall and by data-center presence; empty groups kept."""
    feats = R.model_features(Warehouse(spark, landing).panel)
    grouped = feats.withColumn(
        "group",
        F.explode(F.array(F.lit("Overall"), F.when(F.col("has_dc_state") == 1, "Has DC in state").otherwise("No DC in state"))),
    )
    stats = summarize(grouped, TABLE_ONE_VARIABLES, ["group"], {"p25": 0.25, "median": 0.5, "p75": 0.75})
    grid = spark.createDataFrame([(g, v) for g in TABLE_ONE_GROUPS for v in TABLE_ONE_VARIABLES], "group string, variable string")
    out = grid.join(stats, ["group", "variable"], "left")
    total = F.col("n") + F.col("n_missing")
    has = F.coalesce(F.col("n"), F.lit(0)) > 0
    return out.select(
        "group", "variable", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        F.try_divide(F.col("n_missing") * 100.0, F.nullif(total, F.lit(0))).alias("pct_missing"),
        *[F.when(has, F.col(c)).alias(c) for c in ["mean", "std", "min", "p25", "median", "p75", "max"]],
    )


def _dd_columns(df: DataFrame) -> DataFrame:
    return df.select("state_code", "month_date", *[F.col(f"{c}_dd") for c in ["y", *R.REGRESSORS]])


def absorb_fixed_effects(spark: SparkSession, landing: str) -> DataFrame:
    """State and month effects removed exactly from outcome and regressors."""
    return _dd_columns(Model(spark, landing).absorbed)


def absorb_fixed_effects_alternating(spark: SparkSession, landing: str) -> DataFrame:
    """The same projection by alternating demeaning to convergence."""
    m = Model(spark, landing)
    return _dd_columns(R.absorb_alternating(m.sample, ["y", *R.REGRESSORS]))


def panel_regression_two_way(spark: SparkSession, landing: str) -> DataFrame:
    """Primary model, standard errors clustered by state and month; the table and a
    summary are written under the run folder."""
    m = Model(spark, landing)
    table = m.table("two_way")
    m.run.report(table, "panel_coefficients_two_way")
    fit = m.fit
    m.run.text(
        "model_summary.txt",
        "\n".join([
            "Two-way fixed effects (state, month); covariance clustered by state and month",
            f"observations {fit.n}, entities {fit.n_entities}, periods {fit.n_periods}, k {fit.k}, df {fit.df}",
            f"dropped as absorbed: {', '.join(fit.dropped) or 'none'}",
            *[f"{r[0]}: coef {r[1]:.6g} se {r[2] if r[2] is not None else float('nan'):.6g}" for r in R.coefficient_rows(fit, m.cov("two_way"))],
        ]),
    )
    return table


def cov_robust(spark: SparkSession, landing: str) -> DataFrame:
    """Primary model with heteroskedasticity-robust standard errors."""
    return Model(spark, landing).table("robust")


def cov_clustered_state(spark: SparkSession, landing: str) -> DataFrame:
    """Primary model with standard errors clustered by state."""
    return Model(spark, landing).table("entity")


def cov_driscoll_kraay(spark: SparkSession, landing: str) -> DataFrame:
    """Primary model with Bartlett-kernel (bandwidth 6) Driscoll-Kraay standard errors."""
    return Model(spark, landing).table("kernel")


def covariance_sensitivity(spark: SparkSession, landing: str) -> DataFrame:
    """The exposure coefficient under four covariance choices, from one fit."""
    return Model(spark, landing).covariance_sensitivity()


def effect_test(spark: SparkSession, landing: str, alpha: float = 0.05) -> DataFrame:
    """One-sided test that exposure raises prices, scaled by an interquartile move."""
    return Model(spark, landing).effect_test(alpha)


def leave_one_state_out(spark: SparkSession, landing: str) -> DataFrame:
    """The exposure coefficient without each state in turn, to see whether one state drives it."""
    return S.leave_one_state_out(Model(spark, landing).sample)


def exposure_event_study(spark: SparkSession, landing: str) -> DataFrame:
    """Prices in the months around the start of a state's first data center, against states that start at other times."""
    w = Warehouse(spark, landing)
    starts = openings.facility_starts(read_landed(spark, landing, "facility_milestones"))
    return S.event_study(S.months_since_start(w.panel, openings.state_starts(w.facility_sheet, starts)))


def fit_statistics(spark: SparkSession, landing: str) -> DataFrame:
    """Goodness of fit and specification statistics of the primary model."""
    m = Model(spark, landing)
    stats = R.fit_statistics(m.fit, m.cov("two_way"), m.sample)
    clean = {k: (None if v is None or (isinstance(v, float) and not math.isfinite(v)) else (float(v) if isinstance(v, float) else v)) for k, v in stats.items()}
    clean = {k: (v.item() if hasattr(v, "item") else v) for k, v in clean.items()}
    return spark.createDataFrame([tuple(clean.values())], R.FIT_STATISTICS_SCHEMA)


def fitted_residuals(spark: SparkSession, landing: str) -> DataFrame:
    """Fitted value, residual and actual price per sample row (snapshotted)."""
    m = Model(spark, landing)
    path = m.run.snapshot(m.residuals, "fitted_residuals")
    return spark.read.parquet(path)


def residual_histogram(spark: SparkSession, landing: str) -> DataFrame:
    return D.residual_histogram(Model(spark, landing).residuals)


def qq_points(spark: SparkSession, landing: str) -> DataFrame:
    return D.qq_points(Model(spark, landing).residuals)


def mean_residual_by_month(spark: SparkSession, landing: str) -> DataFrame:
    return D.mean_by_period(Model(spark, landing).residuals)


def residual_acf(spark: SparkSession, landing: str) -> DataFrame:
    return D.acf(D.mean_by_period(Model(spark, landing).residuals), "month_date", "mean_resid")


def residual_diagnostics(spark: SparkSession, landing: str) -> DataFrame:
    """Residual mean and spread and within-state lag-1 correlation; summary JSON written."""
    m = Model(spark, landing)
    out = D.residual_summary(m.residuals)
    row = out.first()
    m.run.json("residual_diagnostics.json", row.asDict())
    return out


def wild_bootstrap_test(spark: SparkSession, landing: str) -> DataFrame:
    """The exposure effect tested by a wild bootstrap over states."""
    return wild_cluster_test(Model(spark, landing).sample)


def sector_price_gap(spark: SparkSession, landing: str) -> DataFrame:
    """How much more homes and shops pay than industry as data centers open in their state.

    Exposure is clipped to its 1st and 99th percentiles among months with a residential price."""
    w = Warehouse(spark, landing)
    panel = materialize(w.panel, "panel")
    starts = openings.facility_starts(read_landed(spark, landing, "facility_milestones"))
    opened = openings.open_capacity(panel, openings.running_facilities(w.facility_sheet), starts)
    priced = panel.select("state_code", "month_date", finite_or_null("res_price_cents_kwh").alias("price"))
    exposure = winsorize(opened.join(priced, ["state_code", "month_date"]), "exposure_open", "exposure_w", where=F.col("price").isNotNull())
    return G.sector_price_gap(G.sector_sample(w.stage_retail, exposure))
