"""Two-way fixed effects against a dummy-variable least-squares fit in numpy."""

import datetime as dt

import numpy as np
import pytest

from wattpanel.plans import regression as R


def unbalanced_panel(seed=3, n_ent=7, n_per=9):
    rng = np.random.default_rng(seed)
    rows = []
    a = rng.normal(size=n_ent)
    b = rng.normal(size=n_per)
    for i in range(n_ent):
        for t in range(n_per):
            if (i * 7 + t * 3) % 5 == 0 and t > 0:
                continue
            x1, x2 = float(rng.normal()), float(rng.normal())
            y = float(2.0 * x1 - 0.5 * x2 + a[i] + b[t] + 0.1 * rng.normal())
            rows.append((f"S{i}", dt.date(2023 + t // 12, t % 12 + 1, 1), y, x1, x2, float(i)))
    return rows


SCHEMA = "state_code string, month_date date, y double, x1 double, x2 double, ent_const double"


def dummy_residuals(rows, col):
    ents = sorted({r[0] for r in rows})
    pers = sorted({r[1] for r in rows})
    D = np.array([[1.0 if r[0] == e else 0.0 for e in ents] + [1.0 if r[1] == p else 0.0 for p in pers[1:]] for r in rows])
    v = np.array([r[col] for r in rows])
    return v - D @ np.linalg.lstsq(D, v, rcond=None)[0]


def test_absorption_is_exact_on_unbalanced_panel(spark):
    rows = unbalanced_panel()
    df = spark.createDataFrame(rows, SCHEMA)
    out = R.absorb_two_way(df, ["y", "x1"]).orderBy("state_code", "month_date").collect()
    rows_sorted = sorted(rows, key=lambda r: (r[0], r[1]))
    for col, idx in (("y", 2), ("x1", 3)):
        expect = dummy_residuals(rows_sorted, idx)
        got = np.array([r[f"{col}_dd"] for r in out])
        assert np.max(np.abs(got - expect)) < 1e-9


def test_alternating_matches_exact(spark):
    df = spark.createDataFrame(unbalanced_panel(), SCHEMA)
    exact = {(r.state_code, r.month_date): r.y_dd for r in R.absorb_two_way(df, ["y"]).collect()}
    alt = {(r.state_code, r.month_date): r.y_dd for r in R.absorb_alternating(df, ["y"]).collect()}
    assert max(abs(exact[k] - alt[k]) for k in exact) < 1e-8


def test_fit_recovers_slope_and_drops_absorbed(spark):
    rows = [(s, m, 2.0 * x1 + float(hash(s) % 5) + m.month, x1, x2, c) for s, m, _, x1, x2, c in unbalanced_panel()]
    df = spark.createDataFrame(rows, SCHEMA)
    fit = R.fit_two_way(R.absorb_two_way(df, ["y", "x1", "ent_const"]), "y", ["x1", "ent_const"])
    assert fit.names == ["x1"] and fit.dropped == ["ent_const"]
    assert fit.beta[0] == pytest.approx(2.0, abs=1e-9)


def test_dependent_regressors_raise(spark):
    rows = [(s, m, y, x1, x1, c) for s, m, y, x1, _, c in unbalanced_panel()]
    df = spark.createDataFrame(rows, SCHEMA)
    with pytest.raises(R.RegressionError):
        R.fit_two_way(R.absorb_two_way(df, ["y", "x1", "x2"]), "y", ["x1", "x2"])


def test_covariances_match_numpy_sandwich(spark):
    rows = unbalanced_panel()
    df = spark.createDataFrame(rows, SCHEMA)
    fit = R.fit_two_way(R.absorb_two_way(df, ["y", "x1", "x2"]), "y", ["x1", "x2"])
    rs = sorted(rows, key=lambda r: (r[0], r[1]))
    ydd = dummy_residuals(rs, 2)
    Xdd = np.column_stack([dummy_residuals(rs, 3), dummy_residuals(rs, 4)])
    beta = np.linalg.lstsq(Xdd, ydd, rcond=None)[0]
    assert np.allclose(fit.beta, beta, atol=1e-10)
    n = len(rs)
    xbar = np.array([[r[3], r[4]] for r in rs]).mean(axis=0)
    X = np.column_stack([np.ones(n), Xdd + xbar])
    e = ydd - Xdd @ beta
    A = np.linalg.inv(X.T @ X)
    s = X * e[:, None]
    N, T = len({r[0] for r in rs}), len({r[1] for r in rs})
    dof = n - 3 - (N - 1) - (T - 1)
    assert fit.df == dof

    def clustered(keyf):
        groups = {}
        for row, si in zip(rs, s):
            groups.setdefault(keyf(row), np.zeros(3))
            groups[keyf(row)] += si
        return sum(np.outer(g, g) for g in groups.values())

    S = {
        "robust": s.T @ s,
        "entity": clustered(lambda r: r[0]),
        "two_way": clustered(lambda r: r[0]) + clustered(lambda r: r[1]) - clustered(lambda r: (r[0], r[1])),
    }
    for kind, meat in S.items():
        expect = (n / dof) * A @ meat @ A
        assert np.allclose(R.covariance(fit, kind), expect, rtol=1e-8, atol=1e-12), kind


def test_golden_inference():
    from wattpanel.functions.distributions import t_ppf, t_two_sided_p

    beta, se, df = 0.8675269341103441, 0.5408426001594229, 1581
    t = beta / se
    assert t == pytest.approx(1.604028480475882, rel=1e-14)
    assert t_two_sided_p(t, df) == pytest.approx(0.1089075064893541, rel=1e-9)
    c = t_ppf(0.975, df)
    assert beta - c * se == pytest.approx(-0.1933172223048777, rel=1e-10)
    p1 = t_two_sided_p(t, df) / 2
    assert p1 == pytest.approx(0.05445375324467705, rel=1e-9)
    assert beta * 0.11924634016614011 == pytest.approx(0.1034494118882107, rel=1e-12)
    n, resid_sd = 1671, 1.0499126599176691
    ssr = resid_sd ** 2 * (n - 1)
    import math

    assert -n / 2 * (math.log(2 * math.pi) + math.log(ssr / n) + 1) == pytest.approx(-2451.9, abs=0.05)
    assert n - 7 - 50 - 33 == 1581


@pytest.mark.parametrize("factor", [1e-9, 1e9])
def test_unit_of_a_regressor_only_rescales_its_coefficient(spark, factor):
    rows = [(*r[:4], r[4] * factor, r[5]) for r in unbalanced_panel()]
    fits = [R.fit_two_way(R.absorb_two_way(spark.createDataFrame(x, SCHEMA), ["y", "x1", "x2"]), "y", ["x1", "x2"]) for x in (unbalanced_panel(), rows)]
    assert fits[1].names == ["x1", "x2"] and not fits[1].dropped
    assert fits[1].beta * [1, factor] == pytest.approx(fits[0].beta, rel=1e-8)
