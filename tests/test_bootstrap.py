"""The wild cluster bootstrap against refits of every draw with dummy variables in numpy."""

import datetime as dt
import hashlib

import numpy as np
import pytest

from wattpanel.plans import regression as R
from wattpanel.plans.bootstrap import wild_cluster_test

SCHEMA = "state_code string, month_date date, y double, " + ", ".join(f"{x} double" for x in R.REGRESSORS)


def t_statistic(X, effects, y, clusters, j):
    """Coefficient and t of column j, clustered with the n / df factor."""
    Z = np.column_stack([X, effects])
    beta = np.linalg.lstsq(Z, y, rcond=None)[0]
    e = y - Z @ beta
    part = X - effects @ np.linalg.lstsq(effects, X, rcond=None)[0]
    A = np.linalg.inv(part.T @ part)
    S = sum(np.outer(v, v) for v in (part[clusters == c].T @ e[clusters == c] for c in set(clusters)))
    df = len(y) - X.shape[1] - np.linalg.matrix_rank(effects)
    return beta[j], beta[j] / np.sqrt((len(y) / df * A @ S @ A)[j, j])


def test_shares_match_refits_of_every_draw(spark):
    rng, draws = np.random.default_rng(4), 60
    rows = []
    for i in range(7):
        for t in range(12):
            if rng.random() < 0.85:  # an unbalanced panel
                x = rng.normal(size=len(R.REGRESSORS)) + i
                rows.append((f"S{i}", dt.date(2024, t + 1, 1), float(0.3 * x[0] + x[1] + rng.normal() * (i + 1)), *map(float, x)))
    states, months = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    y, X = np.array([r[2] for r in rows]), np.array([r[3:] for r in rows])
    effects = np.column_stack([*(states == s for s in sorted(set(states))), *(months == m for m in sorted(set(months))[1:])]).astype(float)
    coef, t = t_statistic(X, effects, y, states, 0)
    Z = np.column_stack([X[:, 1:], effects])
    fitted = Z @ np.linalg.lstsq(Z, y, rcond=None)[0]
    drawn = []
    for b in range(1, draws + 1):
        sign = {s: 1 if hashlib.sha256(f"{b}:{s}".encode()).hexdigest()[0] < "8" else -1 for s in set(states)}
        drawn.append(t_statistic(X, effects, fitted + np.array([sign[s] for s in states]) * (y - fitted), states, 0)[1])
    drawn = np.array(drawn)
    sample = spark.createDataFrame(rows, SCHEMA)
    got = wild_cluster_test(sample, draws=draws).first()
    assert (got.coef, got.t_stat, got.n_states) == (pytest.approx(coef, rel=1e-8), pytest.approx(t, rel=1e-8), 7)
    assert got.p_two_sided == pytest.approx(np.mean(np.abs(drawn) >= abs(t) - 1e-9)) and 0 < got.p_two_sided < 1
    assert got.p_one_sided == pytest.approx(np.mean(drawn >= t - 1e-9))
    scaled = wild_cluster_test(sample.withColumn("y", sample.y * 100), draws=draws).first()
    assert scaled[2:] == got[2:]


def test_without_variation_there_is_no_answer(spark):
    rng = np.random.default_rng(1)
    rows = [(f"S{i}", dt.date(2024, t + 1, 1), float(rng.normal()), 1.0 * i, *map(float, rng.normal(size=5))) for i in range(4) for t in range(9)]
    got = wild_cluster_test(spark.createDataFrame(rows, SCHEMA), draws=5).first()
    assert tuple(got) == (None, None, 4, None, None, None)
