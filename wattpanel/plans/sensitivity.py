"""How far the price result depends on single states, and what prices do around a state's first opening."""

from __future__ import annotations

from multiprocessing.pool import ThreadPool

import numpy as np
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattpanel.functions.coerce import finite_or_null
from wattpanel.plans import regression as R
from wattpanel.sources.store import materialize

#: Refits that run side by side; each is a handful of short Spark jobs.
PARALLEL_FITS = 8
#: Months before and after an opening that get a coefficient of their own; the ends take all beyond.
WINDOW = 12
BASE_MONTH = -1


def _estimate(sample: DataFrame, param: str) -> tuple[float | None, float | None, float | None]:
    """Coefficient, standard error and p-value of one regressor; None for what can't be had."""
    try:
        fit = R.fit_two_way(R.absorb_two_way(sample, ["y", *R.REGRESSORS]), "y", R.REGRESSORS)
    except R.RegressionError:
        return None, None, None
    rows = {r[0]: r for r in R.coefficient_rows(fit, R.covariance(fit, "two_way"))}
    return (rows[param][1], rows[param][2], rows[param][4]) if param in rows else (None, None, None)


def leave_one_state_out(sample: DataFrame, param: str = "exposure_w") -> DataFrame:
    """The model refitted without each state in turn. A refit that is impossible gives NULLs."""
    spark = sample.sparkSession
    sizes = {r[R.ENTITY]: r["count"] for r in sample.groupBy(R.ENTITY).count().collect()}
    total = sum(sizes.values())

    def refit(state: str | None):
        rest = sample if state is None else sample.where(F.col(R.ENTITY) != state)
        return _estimate(rest, param) if total > sizes.get(state, 0) else (None, None, None)

    states = sorted(sizes)
    with ThreadPool(PARALLEL_FITS) as pool:
        full, *others = pool.map(inheritable_thread_target(spark)(refit), [None, *states])
    rows = [
        (s, sizes[s], total - sizes[s], *est, None if est[0] is None or full[0] is None else est[0] - full[0])
        for s, est in zip(states, others)
    ]
    return spark.createDataFrame(
        rows, "state_code string, n_dropped bigint, nobs bigint, coef double, std_err double, p_value double, coef_change double")


def months_since_start(panel: DataFrame, state_starts: DataFrame) -> DataFrame:
    """Rows with a finite price as `y`, and `d`: months since the state's start, cut off at the window's
    ends; NULL for states without a start."""
    def month(c: str):
        return F.year(c) * 12 + F.month(c)

    d = F.greatest(F.lit(-WINDOW), F.least(F.lit(WINDOW), month(R.TIME) - month("start_date")))
    rows = panel.withColumn("y", finite_or_null("res_price_cents_kwh")).where("y is not null").join(state_starts, R.ENTITY, "left")
    return rows.select(R.ENTITY, R.TIME, "y", F.when(F.col("start_date").isNotNull(), d).alias("d"))


def event_study(rows: DataFrame) -> DataFrame:
    """Least squares of `y` on state effects, month effects and an indicator for each `d` but the month
    before the start; standard errors clustered by state. One row per `d`.

    A coefficient is NULL where the data don't determine it: where its indicator is a combination of
    the others and the effects."""
    spark = rows.sparkSession
    months = range(-WINDOW, WINDOW + 1)
    names = {d: f"d{d + WINDOW}" for d in months if d != BASE_MONTH}
    rows = materialize(rows, "event-study")
    counts = {r.d: r for r in rows.groupBy("d").agg(F.count(F.lit(1)).alias("n"), F.count_distinct(R.ENTITY).alias("s")).collect()}
    present = [n for d, n in names.items() if d in counts]
    found: dict[str, tuple[float, float | None]] = {}
    if present:
        flags = [F.coalesce(F.col("d") == d, F.lit(False)).cast("double").alias(n) for d, n in names.items() if n in present]
        absorbed = R.absorb_two_way(rows.select(R.ENTITY, R.TIME, "y", *flags), ["y", *present])
        found = _determined(absorbed, present)
    out = []
    for d in months:
        coef, err = (0.0, None) if d == BASE_MONTH else found.get(names[d], (None, None))
        out.append((d, counts[d].n if d in counts else 0, counts[d].s if d in counts else 0, coef, err))
    return spark.createDataFrame(out, "d int, n_rows bigint, n_states bigint, coef double, std_err double")


def _determined(absorbed: DataFrame, xs: list[str]) -> dict[str, tuple[float, float | None]]:
    """Coefficient and standard error of each 0/1 regressor that the data determine."""
    gram = R.cross_products(absorbed, [f"{x}_dd" for x in [*xs, "y"]])
    # A flag's own sum of squares is at least about 1/rows of its group unless the effects absorb it.
    alive = [i for i in range(len(xs)) if gram[i, i] > 1e-9]
    if not alive:
        return {}
    unit = np.sqrt(np.diag(gram)[alive])
    scaled = gram[np.ix_(alive, alive)] / np.outer(unit, unit)
    values, vectors = np.linalg.eigh(scaled)
    free = np.linalg.norm(vectors[:, values < 1e-9], axis=1)
    chosen: list[int] = []
    for i in np.argsort(free, kind="stable"):  # determined ones come first and always fit in
        trial = [*chosen, int(i)]
        if np.linalg.matrix_rank(scaled[np.ix_(trial, trial)], tol=1e-9, hermitian=True) == len(trial):
            chosen = trial
    beta = np.linalg.solve(scaled[np.ix_(chosen, chosen)], (gram[alive, -1] / unit)[chosen]) / unit[chosen]
    kept = [xs[alive[i]] for i in chosen]
    try:
        fit = R.fit_two_way(absorbed, "y", kept)
        errors = {r[0]: r[2] for r in R.coefficient_rows(fit, R.covariance(fit, "entity"))}
    except R.RegressionError:  # no degrees of freedom
        errors = {}
    return {x: (float(b), errors.get(x)) for i, x, b in zip(chosen, kept, beta) if free[i] < 1e-6}
