"""Refits without single states, and the price path around openings."""

import datetime as dt

import numpy as np
import pytest

from wattpanel.plans import regression as R
from wattpanel.plans import sensitivity as S


def month(t):
    return dt.date(2022 + t // 12, t % 12 + 1, 1)


def test_leaving_out_a_state_equals_a_fit_on_the_rest(spark):
    rng = np.random.default_rng(5)
    rows = [(f"S{i}", month(t), *map(float, rng.normal(size=1 + len(R.REGRESSORS)))) for i in range(4) for t in range(9)]
    # Exposure moves in S3 alone, so without S3 the state effects absorb it.
    j = 3 + R.REGRESSORS.index("exposure_w")
    rows = [r if r[0] == "S3" else (*r[:j], 1.0, *r[j + 1:]) for r in rows]
    schema = "state_code string, month_date date, y double, " + ", ".join(f"{x} double" for x in R.REGRESSORS)
    got = {r.state_code: r for r in S.leave_one_state_out(spark.createDataFrame(rows, schema)).collect()}

    def dummies(part):
        states, months = sorted({r[0] for r in part}), sorted({r[1] for r in part})
        X = np.array([[*r[3:], *[r[0] == s for s in states], *[r[1] == m for m in months[1:]]] for r in part], float)
        return np.linalg.lstsq(X, np.array([r[2] for r in part]), rcond=None)[0][j - 3]

    full = dummies(rows)
    for s in ("S0", "S1", "S2"):
        want = dummies([r for r in rows if r[0] != s])
        assert got[s].coef == pytest.approx(want, abs=1e-8) and got[s].coef_change == pytest.approx(want - full, abs=1e-8)
    assert (got["S3"].n_dropped, got["S3"].nobs, got["S3"].coef, got["S3"].coef_change) == (9, 27, None, None)


def test_event_study_finds_a_planted_step_and_leaves_the_rest_open(spark):
    starts = {"A": 14, "B": 20, "C": None}
    rows = []
    for i, (state, start) in enumerate(starts.items()):
        for t in range(30):
            d = None if start is None else t - start
            rows.append((state, month(t), 10.0 + i + 0.1 * t + (2.0 if d is not None and d >= 0 else 0.0)))
    panel = spark.createDataFrame([*rows, ("C", month(40), float("nan"))], "state_code string, month_date date, res_price_cents_kwh double")
    first = spark.createDataFrame([(s, month(t)) for s, t in starts.items() if t], "state_code string, start_date date")
    got = {r.d: r for r in S.event_study(S.months_since_start(panel, first)).collect()}
    assert sorted(got) == list(range(-12, 13))
    assert (got[-1].coef, got[-1].std_err) == (0.0, None)
    for d, r in got.items():
        assert r.coef == pytest.approx(2.0 if d >= 0 else 0.0, abs=1e-8)
    assert (got[-12].n_rows, got[-12].n_states, got[12].n_rows, got[12].n_states) == (3 + 9, 2, 4, 1)

    # One state alone: time since its start can't be told from the months.
    alone = S.event_study(S.months_since_start(panel.where("state_code = 'A'"), first)).collect()
    assert all(r.coef is None for r in alone if r.d != -1)
    none = S.event_study(S.months_since_start(panel, first.limit(0))).collect()
    assert len(none) == 25 and all(r.coef is None and r.n_rows == 0 for r in none if r.d != -1)
