"""Fit statistics, the kernel covariance and residual diagnostics against numpy and by hand."""

import math
from datetime import date
from statistics import NormalDist

import numpy as np
import pytest

from tests.test_regression import SCHEMA, unbalanced_panel
from wattpanel.plans import diagnostics as D
from wattpanel.plans import regression as R


def months(n):
    return [date(2023 + t // 12, t % 12 + 1, 1) for t in range(n)]


def test_kernel_covariance_and_fit_statistics_match_numpy(spark):
    rows = sorted(unbalanced_panel())
    df = spark.createDataFrame(rows, SCHEMA)
    fit = R.fit_two_way(R.absorb_two_way(df, ["y", "x1", "x2"]), "y", ["x1", "x2"])
    ents, pers = sorted({r[0] for r in rows}), sorted({r[1] for r in rows})
    dummies = np.array([[*[r[0] == e for e in ents], *[r[1] == p for p in pers[1:]]] for r in rows], float)
    y, x = np.array([r[2] for r in rows]), np.array([r[3:5] for r in rows])
    ydd, xdd = (v - dummies @ np.linalg.lstsq(dummies, v, rcond=None)[0] for v in (y, x))
    beta = np.linalg.lstsq(xdd, ydd, rcond=None)[0]
    e, n = ydd - xdd @ beta, len(rows)
    X = np.column_stack([np.ones(n), xdd + x.mean(axis=0)])
    h = [(X * e[:, None])[[r[1] == p for r in rows]].sum(axis=0) for p in pers]
    S = sum(np.outer(v, v) for v in h)
    for j in range(1, 7):
        for t in range(j, len(h)):
            S = S + (1 - j / 7) * (np.outer(h[t], h[t - j]) + np.outer(h[t - j], h[t]))
    A = np.linalg.inv(X.T @ X)
    assert R.covariance(fit, "kernel") == pytest.approx(n / fit.df * A @ S @ A, rel=1e-7, abs=1e-12)

    got = R.fit_statistics(fit, R.covariance(fit, "two_way"), df)
    ssr = e @ e
    assert got["r2"] == pytest.approx(1 - ssr / (ydd @ ydd)) and got["n_periods"] == len(pers)
    assert got["loglik"] == pytest.approx(-n / 2 * (math.log(2 * math.pi) + math.log(ssr / n) + 1))
    Z = np.column_stack([np.ones(n), x])
    pooled = y - Z @ np.linalg.lstsq(Z, y, rcond=None)[0]
    assert got["poolability_f"] == pytest.approx((pooled @ pooled - ssr) / (len(ents) + len(pers) - 2) / (ssr / fit.df))
    const = y.mean() - x.mean(axis=0) @ beta
    assert got["r2_overall"] == pytest.approx(1 - ((y - const - x @ beta) ** 2).sum() / ((y - y.mean()) ** 2).sum())
    sizes = [sum(r[0] == s for r in rows) for s in ents]
    assert (got["obs_per_entity_min"], got["obs_per_entity_mean"], got["obs_per_entity_max"]) == (min(sizes), n / len(ents), max(sizes))


def test_autocorrelation_by_position(spark):
    x = [1.0, 3.0, 2.0, 5.0]
    series = spark.createDataFrame(list(zip(months(4), x)), "month_date date, v double")
    c = np.array(x) - np.mean(x)
    got = {r.lag: r.acf for r in D.acf(series, "month_date", "v").collect()}
    assert got == pytest.approx({k: float(c[k:] @ c[:-k] / (c @ c)) for k in (1, 2, 3)})
    assert D.acf(series.limit(2), "month_date", "v").count() == 0
    flat = series.selectExpr("month_date", "1.0D v")
    assert [r.acf for r in D.acf(flat, "month_date", "v").collect()] == [None] * 3


def test_residual_summary_leaves_out_flat_and_short_states(spark):
    a, flat, short = [1.0, 2.0, 0.0, 4.0, 1.0], [1.0] * 5, [1.0, 2.0, 3.0]
    rows = [(s, m, v) for s, vs in (("A", a), ("B", flat), ("C", short)) for m, v in zip(months(5), vs)]
    got = D.residual_summary(spark.createDataFrame(rows, "state_code string, month_date date, resid double")).first()
    r = np.corrcoef(a[1:], a[:-1])[0, 1]
    every = [*a, *flat, *short]
    assert tuple(got) == pytest.approx((np.mean(every), np.std(every, ddof=1), r, r, 1))


def test_quantile_points(spark):
    resid = spark.createDataFrame([(v,) for v in (3.0, -1.0, 1.0)], "resid double")
    got = sorted(D.qq_points(resid).collect())
    end = 0.5 ** (1 / 3)
    want = [NormalDist().inv_cdf(p) for p in (1 - end, (2 - 0.3175) / 3.365, end)]
    assert [r.ordered for r in got] == [-1.0, 1.0, 3.0] and [r.theoretical for r in got] == pytest.approx(want, abs=1e-12)
    assert got[0].slope == pytest.approx(np.polyfit(want, [-1, 1, 3], 1)[0])
    assert D.qq_points(resid.limit(0)).count() == 0
