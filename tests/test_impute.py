"""Imputer invariants on an invented facility table with planted signal."""

import math

import numpy as np
import pytest
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from wattpanel.jobs.imputation import candidates
from wattpanel.plans import impute as M


@pytest.fixture(scope="module")
def features(spark):
    # Invented facilities: capacity grows with floor area, so a model can beat the median.
    rng = np.random.default_rng(7)
    rows = []
    for i in range(120):
        sqft = float(rng.uniform(1e4, 1e6))
        mw = float(sqft / 5000.0 * rng.uniform(0.8, 1.2)) if i % 4 else None
        state = ["VA", "TX", "OR"][i % 3]
        rows.append((f"dc-{i:03d}", sqft, None, None, None, float(rng.uniform(30, 45)), float(rng.uniform(-120, -75)),
                     state, "UNKNOWN", "UNKNOWN", "UNKNOWN", "UNKNOWN", "UNKNOWN", mw))
    schema = (
        "facility_id string, facility_size_sqft double, property_size_acres double, number_of_generators double, "
        "number_of_buildings double, lat double, long double, state string, purpose string, power_source string, "
        "cooling_type string, cooling_source string, dedicated_power_plant string, mw_high double"
    )
    return spark.createDataFrame(rows, schema)


def test_out_of_fold_covers_each_row_once(features):
    cands = M.default_candidates(3, 3)
    oof = M.out_of_fold(features, cands)
    n_train = features.where("mw_high > 0").count()
    per = {r.candidate: (r.n, r.d) for r in oof.groupBy("candidate").agg(F.count("*").alias("n"), F.count_distinct("facility_id").alias("d")).collect()}
    assert per == {"A": (n_train, n_train), "B": (n_train, n_train)}
    folds1 = {r.facility_id: r.fold for r in M.training_rows(features).collect()}
    folds2 = {r.facility_id: r.fold for r in M.training_rows(features.repartition(5)).collect()}
    assert folds1 == folds2 and set(folds1.values()) <= set(range(5))

    scores = {r.candidate: r for r in M.select_model(oof, ["A", "B"]).collect()}
    rows = oof.where("candidate = 'B'").collect()
    err = np.array([r.oof_pred - r.mw_observed for r in rows])
    obs = np.array([r.mw_observed for r in rows])
    assert scores["B"].rmse == pytest.approx(math.sqrt(np.mean(err ** 2)), rel=1e-12)
    assert scores["B"].r2 == pytest.approx(1 - np.sum(err ** 2) / np.sum((obs - obs.mean()) ** 2), rel=1e-9)
    assert sum(r.selected for r in scores.values()) == 1
    best = min(scores.values(), key=lambda r: r.rmse)
    assert best.rmse < M.median_baseline_rmse(features)


def test_capped_refit_keeps_observed_values(features):
    out = M.impute_capped(features, M.default_candidates(3, 3)[1]).collect()
    observed = {r.facility_id: r.mw_high for r in features.collect()}
    cap = out[0].cap
    for r in out:
        assert 0.0 <= r.mw_pred <= cap
        if r.is_training:
            assert r.mw_final == observed[r.facility_id]
        else:
            assert r.mw_final == r.mw_pred


def test_rounds_are_chosen_by_held_out_error(spark, features):
    assert [c.rounds for c in candidates(spark)] == [2000, 800]
    most = M.Candidate("B", True, 2, 40)
    chosen = M.tuned(most, M.training_rows(features))
    assert 8 < chosen.rounds <= 40 and chosen.depth == most.depth
    assert M.tuned(most, M.training_rows(features.where("mw_high > 0").limit(1))) == most


def test_trees_grow_from_stored_vectors_in_few_partitions(spark, features, monkeypatch):
    inputs = []
    fit = GBTRegressor.fit
    monkeypatch.setattr(GBTRegressor, "fit", lambda self, rows, *args: inputs.append(rows) or fit(self, rows, *args))
    rows = M.training_rows(features).repartition(6).cache()
    c = M.Candidate("B", True, 3, 4)
    model = M.fit_trees(c, rows)
    assert inputs[0].columns == ["features", "label"] and inputs[0].rdd.getNumPartitions() == 1
    whole = M.build_pipeline(c, M.usable_numerics(rows), M.category_bins(rows)).fit(rows)
    found, expected = ({r.facility_id: r.prediction for r in m.transform(features).collect()} for m in (model, whole))
    assert found == pytest.approx(expected)
