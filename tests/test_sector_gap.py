"""Effects of several overlapping groups, and the price gap between sectors, against least squares in numpy."""

import datetime as dt

import numpy as np
import pytest

from wattpanel.plans.effects import absorb_effects
from wattpanel.plans.sector_gap import SECTOR_EFFECTS, sector_price_gap, sector_sample

SAMPLE = "state_code string, month_date date, sector_code string, y double, RES double, COM double"


def invented_rows(seed=5, states=6, months=7):
    """Prices with gaps, the first month delivered several times over."""
    rng, rows = np.random.default_rng(seed), []
    for s in range(states):
        for m in range(months):
            exposure = float(rng.gamma(1.0) * (m > s % 4))
            for k, sector in enumerate(["RES", "COM", "IND"]):
                for _ in range(1 if m else 5):
                    if rng.random() < 0.85:
                        y = 10 + s + m * 0.3 * k + exposure * (2.0, 0.5, 0.0)[k] + rng.normal()
                        rows.append((f"S{s}", dt.date(2024, m + 1, 1), sector, float(y), exposure * (k == 0), exposure * (k == 1)))
    return rows


def indicators(rows):
    columns = []
    for pick in ((0, 1), (0, 2), (1, 2)):
        keys = [tuple(r[i] for i in pick) for r in rows]
        columns += [[float(k == level) for k in keys] for level in sorted(set(keys))]
    return np.array(columns).T


def test_what_is_left_equals_the_exact_projection(spark):
    rows = sorted(invented_rows())
    d, v = indicators(rows), np.array([r[3:] for r in rows])
    expected = v - d @ np.linalg.lstsq(d, v, rcond=None)[0]
    out = sorted(absorb_effects(spark.createDataFrame(rows, SAMPLE), ["y", "RES", "COM"], ["state_code", "month_date"], SECTOR_EFFECTS).collect())
    assert np.abs(np.array([[r.y_dd, r.RES_dd, r.COM_dd] for r in out]) - expected).max() < 1e-8


def test_gap_matches_least_squares_and_ignores_common_moves(spark):
    rows = invented_rows()
    d, v = indicators(rows), np.array([r[3:] for r in rows])
    left = v - d @ np.linalg.lstsq(d, v, rcond=None)[0]
    x, y, state = left[:, 1:], left[:, 0], np.array([r[0] for r in rows])
    a = np.linalg.inv(x.T @ x)
    beta = a @ x.T @ y
    scores = np.array([x[state == s].T @ (y - x @ beta)[state == s] for s in sorted(set(state))])
    errors = np.sqrt(np.diag(a @ scores.T @ scores @ a) * len(scores) / (len(scores) - 1))
    moved = [(*r[:3], r[3] + 50.0 * (r[0] == "S1" and r[1].month == 2), *r[4:]) for r in rows]
    got = sector_price_gap(spark.createDataFrame(moved, SAMPLE)).collect()
    assert [r.sector_code for r in got] == ["RES", "COM"]
    assert [r.coef for r in got] == pytest.approx(list(beta), abs=1e-8)
    assert [r.std_err for r in got] == pytest.approx(list(errors), abs=1e-8)
    assert all(0 <= r.p_value <= 1 and (r.nobs, r.n_states) == (len(rows), 6) for r in got)


def test_undetermined_and_empty_samples_give_nulls(spark):
    month = dt.date(2024, 1, 1)
    prices = spark.createDataFrame([("TX", month, "RES", 9.0), ("TX", month, "IND", 5.0), ("TX", month, "COM", float("nan")), ("VA", month, "RES", 7.0), ("TX", month, "TRA", 1.0)],
                                   "state_code string, month_date date, sector_code string, price_cents_kwh double")
    exposure = spark.createDataFrame([("TX", month, 2.0), ("VA", month, None)], "state_code string, month_date date, exposure_w double")
    sample = sector_sample(prices, exposure)
    assert [tuple(r)[1:] for r in sector_price_gap(sample).collect()] == [(None, None, None, None, 2, 1)] * 2
    assert [r.nobs for r in sector_price_gap(sample.limit(0)).collect()] == [0, 0]
