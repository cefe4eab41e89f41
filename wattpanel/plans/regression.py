"""Two-way fixed-effects panel regression with robust, clustered and kernel covariances.

Spark makes every pass over the rows; the driver only solves period-by-period and
regressor-by-regressor systems:

* absorption (exact, any unbalanced panel): demean by entity; then the period effects
  solve (diag(n_t) - sum_i m_i m_i' / n_i) g = sum of entity-demeaned values per period,
  where m_i marks the periods of entity i; subtract the entity-demeaned g.
* fit: least squares of demeaned y on demeaned x (Frisch-Waugh-Lovell), intercept
  mean(y) - mean(x)'b, X = [1, x_dd + mean(x)], scores s = X e.
* covariance: V = n/df (X'X)^-1 S (X'X)^-1 with S from score outer products (White),
  per-cluster score sums (Liang-Zeger), entity + time - cell (Cameron-Gelbach-Miller),
  or Bartlett-weighted period sums (Driscoll-Kraay).
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattpanel.functions.coerce import finite_or_null
from wattpanel.functions.distributions import f_sf, t_ppf, t_two_sided_p
from wattpanel.operators.stats import winsorize
from wattpanel.sources.store import materialize

ENTITY, TIME = "state_code", "month_date"
EXPOSURE = "dc_mw_per_res_mkwh"
CONTROLS = ["ln_generation_mwh_total", "share_coal", "share_gas", "share_nuclear", "fuel_cost_proxy"]
REGRESSORS = ["exposure_w", *CONTROLS]
SAMPLE_COLUMNS = [ENTITY, TIME, "y", *REGRESSORS]


class RegressionError(ValueError):
    """The model cannot be estimated (no variation, dependent regressors)."""


# ---------------------------------------------------------------- sample

def model_features(panel: DataFrame) -> DataFrame:
    """ln(1 + generation) and a 0/1 flag for states with data centers."""
    return panel.withColumn("ln_generation_mwh_total", F.log1p("generation_mwh_total")).withColumn(
        "has_dc_state", (F.coalesce(F.col("dc_count"), F.lit(0)) > 0).cast("int")
    )


def winsorized_exposure(panel: DataFrame, p: float = 0.01) -> DataFrame:
    """Rows with a finite price; exposure clipped to its exact p and 1-p quantiles."""
    rows = panel.where(finite_or_null("res_price_cents_kwh").isNotNull())
    return winsorize(rows, EXPOSURE, "exposure_w", p)


def regression_sample(panel: DataFrame, p: float = 0.01) -> DataFrame:
    """Complete cases of price, winsorized exposure and the five controls."""
    w = winsorized_exposure(model_features(panel), p)
    cols = {"y": finite_or_null("res_price_cents_kwh"), "exposure_w": finite_or_null("exposure_w")}
    cols.update({c: finite_or_null(c) for c in CONTROLS})
    out = w.select(ENTITY, TIME, *[v.alias(k) for k, v in cols.items()])
    return out.dropna(subset=["y", *REGRESSORS])


def within_variation(sample: DataFrame, col: str = "exposure_w", entity: str = ENTITY) -> DataFrame:
    """Per entity: rows, sample std of `col` (NULL below 2 rows), whether it varies."""
    return sample.groupBy(entity).agg(
        F.count(F.lit(1)).alias("n"), F.stddev_samp(col).alias("sd_exposure")
    ).select(entity, F.col("n").cast("long"), "sd_exposure", F.coalesce(F.col("sd_exposure") > 0, F.lit(False)).alias("varies"))


def require_within_variation(sample: DataFrame, col: str = "exposure_w", entity: str = ENTITY) -> None:
    if within_variation(sample, col, entity).where("varies").isEmpty():
        raise RegressionError(f"{col} does not vary within any {entity}; fixed effects absorb it")


# ---------------------------------------------------------------- absorption

def _period_index(df: DataFrame, time: str) -> DataFrame:
    """Dense 0-based index of the distinct periods (a small, bounded dimension)."""
    periods = df.select(time).distinct()
    return periods.withColumn("_t", (F.row_number().over(Window.orderBy(time)) - 1).cast("int"))


def _incidence_gram(lists: DataFrame, n_periods: int) -> np.ndarray:
    """sum_i m_i m_i' / n_i from per-entity period lists, accumulated per partition with
    numpy and summed on the driver (one T x T matrix per partition)."""
    T = n_periods

    def partial(batches):
        import numpy as _np
        import pandas as _pd

        acc = _np.zeros((T, T))
        for pdf in batches:
            for ts in pdf["_ts"]:
                idx = _np.asarray(ts, dtype=int)
                acc[_np.ix_(idx, idx)] += 1.0 / len(idx)
        yield _pd.DataFrame({"_m": [acc.ravel().tolist()]})

    parts = lists.mapInPandas(partial, "_m array<double>").collect()
    total = np.zeros(T * T)
    for r in parts:
        total += np.asarray(r["_m"])
    return total.reshape(T, T)


def absorb_two_way(df: DataFrame, cols: list[str], entity: str = ENTITY, time: str = TIME) -> DataFrame:
    """Add `<c>_dd`: the residual of each column on full entity and period indicator
    sets (exact on unbalanced panels), plus entity-demeaned `<c>_e`."""
    spark = df.sparkSession
    periods = _period_index(df, time)
    T = periods.count()
    d = df.join(F.broadcast(periods), time)
    w = Window.partitionBy(entity)
    for c in cols:
        d = d.withColumn(f"{c}_e", F.col(c) - F.avg(c).over(w))
    d = materialize(d, "entity-demeaned")
    lists = d.groupBy(entity).agg(F.collect_list("_t").alias("_ts"))
    gram = _incidence_gram(lists, T)
    per_t = d.groupBy("_t").agg(F.count(F.lit(1)).alias("_nt"), *[F.sum(f"{c}_e").alias(c) for c in cols]).collect()
    n_t = np.zeros(T)
    b = np.zeros((T, len(cols)))
    for r in per_t:
        n_t[r["_t"]] = r["_nt"]
        b[r["_t"]] = [r[c] for c in cols]
    A = np.diag(n_t) - gram
    gamma = np.linalg.pinv(A, rcond=1e-12, hermitian=True) @ b
    g = spark.createDataFrame(
        [(int(t), *[float(v) for v in gamma[t]]) for t in range(T)], ["_t", *[f"_g_{c}" for c in cols]]
    )
    d = d.join(F.broadcast(g), "_t")
    for c in cols:
        d = d.withColumn(f"{c}_dd", F.col(f"{c}_e") - (F.col(f"_g_{c}") - F.avg(f"_g_{c}").over(w)))
    return materialize(d.drop("_t", *[f"_g_{c}" for c in cols]), "absorbed")


def absorb_alternating(df: DataFrame, cols: list[str], entity: str = ENTITY, time: str = TIME,
                       tol: float = 1e-10, max_sweeps: int = 1000, checkpoint_every: int = 10) -> DataFrame:
    """Add `<c>_dd` by alternating entity and period demeaning until no group mean
    exceeds `tol`; raises when it does not converge within `max_sweeps`. Lineage is cut
    by writing the state to the checkpoint folder every few sweeps."""
    d = df.select("*", *[F.col(c).cast("double").alias(f"{c}_dd") for c in cols])
    we, wt = Window.partitionBy(entity), Window.partitionBy(time)
    for sweep in range(1, max_sweeps + 1):
        for c in cols:
            d = d.withColumn(f"{c}_dd", F.col(f"{c}_dd") - F.avg(f"{c}_dd").over(we))
        for c in cols:
            d = d.withColumn(f"{c}_dd", F.col(f"{c}_dd") - F.avg(f"{c}_dd").over(wt))
        if sweep % checkpoint_every == 0 or sweep == max_sweeps:
            d = materialize(d, "demeaning")
        ent = d.groupBy(entity).agg(*[F.abs(F.avg(f"{c}_dd")).alias(c) for c in cols])
        worst = ent.agg(F.max(F.greatest(*[F.col(c) for c in cols])) if len(cols) > 1 else F.max(cols[0])).first()[0]
        if worst is not None and worst <= tol:
            return materialize(d, "demeaned")
    raise RegressionError(f"alternating demeaning did not converge within {max_sweeps} sweeps")


# ---------------------------------------------------------------- fit

@dataclass
class PanelFit:
    """A fitted two-way model: small driver-side arrays plus the scored rows."""

    names: list[str]
    beta: np.ndarray
    intercept: float
    xbar: np.ndarray
    ybar: float
    xtx_inv: np.ndarray
    n: int
    k: int
    n_entities: int
    n_periods: int
    df: int
    ssr: float
    tss_dd: float
    scored: DataFrame
    dropped: list[str] = field(default_factory=list)
    entity: str = ENTITY
    time: str = TIME

    @property
    def params(self) -> list[str]:
        return ["const", *self.names]

    @property
    def coef(self) -> np.ndarray:
        return np.concatenate([[self.intercept], self.beta])


def _sums(df: DataFrame, exprs: dict[str, F.Column]) -> dict[str, float]:
    row = df.agg(*[e.alias(k) for k, e in exprs.items()]).first()
    return {k: (row[k] if row[k] is not None else 0.0) for k in exprs}


def fit_two_way(absorbed: DataFrame, y: str, xs: list[str], entity: str = ENTITY, time: str = TIME,
                absorbed_tol: float = 1e-10) -> PanelFit:
    """Least squares of y_dd on the x_dd columns; absorbed regressors are dropped and
    linearly dependent ones raise."""
    cols = [y, *xs]
    ex = {"n": F.count(F.lit(1)), "N": F.count_distinct(entity), "T": F.count_distinct(time)}
    for c in cols:
        ex[f"m_{c}"] = F.avg(c)
        ex[f"s_{c}"] = F.sum(f"{c}_dd")
        ex[f"v_{c}"] = F.coalesce(F.var_pop(c), F.lit(0.0))
    for a, b in combinations_with_replacement(cols, 2):
        ex[f"p_{a}_{b}"] = F.sum(F.col(f"{a}_dd") * F.col(f"{b}_dd"))
    s = _sums(absorbed, ex)
    n = int(s["n"])
    kept, dropped = [], []
    for x in xs:
        ss_dd = s[f"p_{x}_{x}"]
        rounding = 1e-26 * n * s[f"m_{x}"] ** 2
        if ss_dd <= absorbed_tol * s[f"v_{x}"] * n + rounding:
            dropped.append(x)
        else:
            kept.append(x)

    def p(a: str, b: str) -> float:
        return s[f"p_{a}_{b}"] if f"p_{a}_{b}" in s else s[f"p_{b}_{a}"]

    sxx = np.array([[p(a, b) for b in kept] for a in kept]).reshape(len(kept), len(kept))
    sxy = np.array([p(a, y) for a in kept])
    unit = np.sqrt(np.diag(sxx))  # all that follows is worked out in each regressor's own unit
    scaled = sxx / np.outer(unit, unit)
    if kept and np.linalg.matrix_rank(scaled, tol=1e-10) < len(kept):
        raise RegressionError("regressors are linearly dependent after absorbing the effects")
    beta = np.linalg.solve(scaled, sxy / unit) / unit if kept else np.zeros(0)
    xbar = np.array([s[f"m_{x}"] for x in kept])
    ybar = s[f"m_{y}"]
    intercept = float(ybar - xbar @ beta)
    k = 1 + len(kept)
    N, T = int(s["N"]), int(s["T"])
    df = n - k - (N - 1) - (T - 1)
    if df <= 0:
        raise RegressionError(f"no residual degrees of freedom (n={n}, k={k}, N={N}, T={T})")
    sx = np.array([s[f"s_{x}"] for x in kept])
    xtx = np.empty((k, k))
    xtx[0, 0] = n
    xtx[0, 1:] = xtx[1:, 0] = sx + n * xbar
    xtx[1:, 1:] = sxx + np.outer(xbar, sx) + np.outer(sx, xbar) + n * np.outer(xbar, xbar)
    unit = np.sqrt(np.diag(xtx))
    xtx_inv = np.linalg.inv(xtx / np.outer(unit, unit)) / np.outer(unit, unit)

    e = F.col(f"{y}_dd")
    for b, x in zip(beta, kept):
        e = e - F.lit(float(b)) * F.col(f"{x}_dd")
    scored = absorbed.withColumn("_e", e).withColumn("_s0", F.col("_e"))
    for j, x in enumerate(kept, start=1):
        scored = scored.withColumn(f"_s{j}", (F.col(f"{x}_dd") + F.lit(float(xbar[j - 1]))) * F.col("_e"))
    scored = materialize(scored, "scored")
    tot = _sums(scored, {"ssr": F.sum(F.col("_e") * F.col("_e")), "tss": F.sum(F.col(f"{y}_dd") * F.col(f"{y}_dd"))})
    return PanelFit(
        names=kept, beta=beta, intercept=intercept, xbar=xbar, ybar=ybar, xtx_inv=xtx_inv, n=n, k=k,
        n_entities=N, n_periods=T, df=df, ssr=tot["ssr"], tss_dd=tot["tss"], scored=scored, dropped=dropped,
        entity=entity, time=time,
    )


# ---------------------------------------------------------------- covariance

def _score_cols(fit: PanelFit) -> list[str]:
    return [f"_s{j}" for j in range(fit.k)]


def cross_products(df: DataFrame, cols: list[str]) -> np.ndarray:
    """Sums over all rows of the products of every two columns."""
    k = len(cols)
    pairs = [(i, j) for i in range(k) for j in range(i, k)]
    row = df.agg(*[F.sum(F.col(cols[i]) * F.col(cols[j])).alias(f"o{i}_{j}") for i, j in pairs]).first()
    S = np.zeros((k, k))
    for i, j in pairs:
        S[i, j] = S[j, i] = row[f"o{i}_{j}"] or 0.0
    return S


def _cluster_sum(fit: PanelFit, keys: list[str]) -> np.ndarray:
    cols = _score_cols(fit)
    sums = fit.scored.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in cols])
    return cross_products(sums, cols)


def score_meat(fit: PanelFit, kind: str, bandwidth: int = 6) -> np.ndarray:
    """S for kind 'robust', 'entity', 'time', 'two_way' or 'kernel'."""
    cols = _score_cols(fit)
    if kind == "robust":
        return cross_products(fit.scored, cols)
    if kind == "entity":
        return _cluster_sum(fit, [fit.entity])
    if kind == "time":
        return _cluster_sum(fit, [fit.time])
    if kind == "two_way":
        return _cluster_sum(fit, [fit.entity]) + _cluster_sum(fit, [fit.time]) - _cluster_sum(fit, [fit.entity, fit.time])
    if kind == "kernel":
        per = fit.scored.groupBy(fit.time).agg(*[F.sum(c).alias(c) for c in cols]).collect()
        h = {r[fit.time]: np.array([r[c] for c in cols]) for r in per}
        S = sum((np.outer(v, v) for v in h.values()), np.zeros((fit.k, fit.k)))
        for j in range(1, bandwidth + 1):
            wj = 1.0 - j / (bandwidth + 1.0)
            for t, ht in h.items():
                lagged = _months_before(t, j)
                if lagged in h:
                    S += wj * (np.outer(ht, h[lagged]) + np.outer(h[lagged], ht))
        return S
    raise ValueError(f"unknown covariance kind {kind!r}")


def _months_before(d, j: int):
    m = d.year * 12 + (d.month - 1) - j
    return d.replace(year=m // 12, month=m % 12 + 1, day=1)


def covariance(fit: PanelFit, kind: str, bandwidth: int = 6) -> np.ndarray:
    A = fit.xtx_inv
    return (fit.n / fit.df) * A @ score_meat(fit, kind, bandwidth) @ A


COEF_SCHEMA = "param string, coef double, std_err double, t_stat double, p_value double, ci_95_low double, ci_95_high double"


def coefficient_rows(fit: PanelFit, V: np.ndarray) -> list[tuple]:
    crit = t_ppf(0.975, fit.df)
    rows = []
    for name, b, v in zip(fit.params, fit.coef, np.diag(V)):
        if v is None or not math.isfinite(v) or v < 0:
            rows.append((name, float(b), None, None, None, None, None))
            continue
        b, se = float(b), math.sqrt(float(v))
        t = b / se if se > 0 else None
        p = float(t_two_sided_p(t, fit.df)) if t is not None else None
        rows.append((name, b, se, t, p, b - crit * se, b + crit * se))
    return rows


def coefficient_table(spark: SparkSession, fit: PanelFit, V: np.ndarray) -> DataFrame:
    return spark.createDataFrame(coefficient_rows(fit, V), COEF_SCHEMA)


# ---------------------------------------------------------------- fit statistics

def fit_statistics(fit: PanelFit, V_two_way: np.ndarray, sample: DataFrame, y: str = "y") -> dict:
    """R-squared variants, log-likelihood, F tests and observations per entity."""
    n, k, df, N, T = fit.n, fit.k, fit.df, fit.n_entities, fit.n_periods
    ssr = fit.ssr
    r2 = 1.0 - ssr / fit.tss_dd if fit.tss_dd > 0 else float("nan")
    b = {x: float(v) for x, v in zip(fit.names, fit.beta)}
    sc = fit.scored
    within_res = F.col(f"{y}_e")
    for x, v in b.items():
        within_res = within_res - F.lit(v) * F.col(f"{x}_e")
    overall_pred = F.lit(fit.intercept)
    for x, v in b.items():
        overall_pred = overall_pred + F.lit(v) * F.col(x)
    s = _sums(sc, {
        "w_ssr": F.sum(within_res * within_res),
        "w_sst": F.sum(F.col(f"{y}_e") * F.col(f"{y}_e")),
        "o_ssr": F.sum((F.col(y) - overall_pred) * (F.col(y) - overall_pred)),
        "o_sst": F.sum((F.col(y) - F.lit(fit.ybar)) * (F.col(y) - F.lit(fit.ybar))),
    })
    means = sc.groupBy(fit.entity).agg(F.avg(y).alias("_y"), *[F.avg(x).alias(f"_m_{x}") for x in b], F.count(F.lit(1)).alias("_c"))
    between_pred = F.lit(fit.intercept)
    for x, v in b.items():
        between_pred = between_pred + F.lit(v) * F.col(f"_m_{x}")
    bm = means.agg(
        F.sum((F.col("_y") - between_pred) ** 2).alias("ssr"),
        F.coalesce(F.var_pop("_y") * F.count(F.lit(1)), F.lit(0.0)).alias("sst"),
        F.min("_c").alias("cmin"), F.avg("_c").alias("cmean"), F.max("_c").alias("cmax"),
    ).first()

    def r2_of(res, tot):
        return 1.0 - res / tot if tot and tot > 0 else None

    # Pooled least squares of y on [1, x] for the poolability test.
    names = list(b)
    zs = [F.lit(1.0)] + [F.col(x) for x in names]
    zk = len(zs)
    zz_ex = {f"z{i}_{j}": F.sum(zs[i] * zs[j]) for i in range(zk) for j in range(i, zk)}
    zz_ex.update({f"zy{i}": F.sum(zs[i] * F.col(y)) for i in range(zk)})
    zz_ex["yy"] = F.sum(F.col(y) * F.col(y))
    z = _sums(sc, zz_ex)
    ZZ = np.zeros((zk, zk))
    for i in range(zk):
        for j in range(i, zk):
            ZZ[i, j] = ZZ[j, i] = z[f"z{i}_{j}"]
    Zy = np.array([z[f"zy{i}"] for i in range(zk)])
    bp = np.linalg.lstsq(ZZ, Zy, rcond=None)[0]
    ssr_pooled = float(z["yy"] - 2 * bp @ Zy + bp @ ZZ @ bp)
    pool_df1 = N + T - 2
    pool_f = ((ssr_pooled - ssr) / pool_df1) / (ssr / df) if ssr > 0 and pool_df1 > 0 else None
    f_stat = (r2 / (k - 1)) / ((1 - r2) / df) if k > 1 and r2 < 1 else None
    robust_f = None
    if k > 1:
        Vs = V_two_way[1:, 1:]
        try:
            robust_f = float(fit.beta @ np.linalg.solve(Vs, fit.beta)) / (k - 1)
        except np.linalg.LinAlgError:
            robust_f = None
    return {
        "n": n, "n_entities": N, "n_periods": T, "k": k, "df": df,
        "r2": r2,
        "r2_within": r2_of(s["w_ssr"], s["w_sst"]),
        "r2_between": r2_of(bm["ssr"], bm["sst"]),
        "r2_overall": r2_of(s["o_ssr"], s["o_sst"]),
        "loglik": -n / 2.0 * (math.log(2 * math.pi) + math.log(ssr / n) + 1.0) if ssr > 0 else None,
        "f_stat": f_stat,
        "f_pvalue": f_sf(f_stat, k - 1, df) if f_stat is not None else None,
        "robust_f": robust_f,
        "poolability_f": pool_f,
        "poolability_pvalue": f_sf(pool_f, pool_df1, df) if pool_f is not None else None,
        "obs_per_entity_min": int(bm["cmin"]), "obs_per_entity_mean": float(bm["cmean"]),
        "obs_per_entity_max": int(bm["cmax"]),
    }


FIT_STATISTICS_SCHEMA = (
    "n bigint, n_entities bigint, n_periods bigint, k int, df bigint, r2 double, r2_within double, "
    "r2_between double, r2_overall double, loglik double, f_stat double, f_pvalue double, robust_f double, "
    "poolability_f double, poolability_pvalue double, obs_per_entity_min bigint, obs_per_entity_mean double, "
    "obs_per_entity_max bigint"
)


def fitted_residuals(fit: PanelFit, y: str = "y") -> DataFrame:
    """Per sample row: fitted (intercept + slopes times raw regressors, effects excluded),
    residual after both effects, and the actual outcome."""
    fitted = F.lit(fit.intercept)
    for x, v in zip(fit.names, fit.beta):
        fitted = fitted + F.lit(float(v)) * F.col(x)
    return fit.scored.select(fit.entity, fit.time, fitted.alias("fitted"), F.col("_e").alias("resid"), F.col(y).alias("actual"))
