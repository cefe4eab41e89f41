"""Dedupe, merges, surrogate keys and distributed statistics."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from wattpanel.operators.dedupe import keep_largest, keep_last
from wattpanel.operators.merge import assign_surrogate_keys, insert_absent, merge, upsert
from wattpanel.operators.stats import exact_quantiles, histogram, population_zscores, summarize


def test_keep_last_null_keys_equal(spark):
    df = spark.createDataFrame(
        [(None, 1, "a"), (None, 2, "b"), ("k", 5, "c"), ("k", 3, "d"), ("k", 5, "c")], "k string, o int, v string"
    )
    got = {r.k: r.v for r in keep_last(df, ["k"], ["o"]).collect()}
    assert got == {None: "b", "k": "c"}


def test_keep_largest_nulls_last(spark):
    df = spark.createDataFrame([("g", 10.0, None), ("g", 10.0, 3.0), ("g", 5.0, 9.0), ("h", None, 1.0)],
                               "g string, v double, c double")
    got = {r.g: (r.v, r.c) for r in keep_largest(df, ["g"], "v", "c").collect()}
    assert got == {"g": (10.0, 3.0), "h": (None, 1.0)}


def test_upsert_replaces_and_is_idempotent(spark):
    target = spark.createDataFrame([("a", 1.0), ("b", 2.0)], "k string, v double")
    batch = spark.createDataFrame([("b", None), ("c", 3.0)], "k string, v double")
    once = upsert(target, batch, ["k"])
    twice = upsert(once, batch, ["k"])
    assert sorted(once.collect()) == sorted(twice.collect())
    assert {r.k: r.v for r in once.collect()} == {"a": 1.0, "b": None, "c": 3.0}


def test_insert_absent_keeps_stored(spark):
    target = spark.createDataFrame([("a", 1.0)], "k string, v double")
    batch = spark.createDataFrame([("a", 9.0), ("b", 2.0)], "k string, v double")
    assert {r.k: r.v for r in insert_absent(target, batch, ["k"]).collect()} == {"a": 1.0, "b": 2.0}


def test_merge_rules_and_guard(spark):
    target = spark.createDataFrame([("x", "reported", 40.0, 12.0), ("y", "imputed", 5.0, 5.0)],
                                   "k string, src string, v double, imp double")
    batch = spark.createDataFrame([("x", "imputed", 7.0, 7.0), ("y", "imputed", 6.0, 6.0), ("z", "imputed", 1.0, 1.0)],
                                  "k string, src string, v double, imp double")
    out = merge(target, batch, ["k"], {"imp": "old"}, guard=F.col("old.src") != "reported")
    got = {r.k: (r.src, r.v, r.imp) for r in out.collect()}
    assert got == {"x": ("reported", 40.0, 12.0), "y": ("imputed", 6.0, 5.0), "z": ("imputed", 1.0, 1.0)}


def test_surrogate_keys_stable(spark):
    first = assign_surrogate_keys(None, spark.createDataFrame([("VA",), ("AA",)], "c string"), "c", "sk")
    assert {r.c: r.sk for r in first.collect()} == {"AA": 1, "VA": 2}
    second = assign_surrogate_keys(first, spark.createDataFrame([("VA",), ("BB",), ("AB",)], "c string"), "c", "sk")
    assert {r.c: r.sk for r in second.collect()} == {"AA": 1, "VA": 2, "AB": 3, "BB": 4}


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_exact_quantiles_match_numpy(spark, partitions):
    rng = np.random.default_rng(1)
    vals = [(g, float(v)) for g in ("a", "b", "c") for v in rng.normal(size=37 if g != "c" else 1)]
    vals.append(("a", None))
    df = spark.createDataFrame(vals, "g string, v double").repartition(partitions)
    probs = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p99": 0.99}
    got = {r.g: r for r in exact_quantiles(df, "v", probs, ["g"]).collect()}
    for g in ("a", "b", "c"):
        arr = np.array([v for gg, v in vals if gg == g and v is not None])
        for name, p in probs.items():
            assert got[g][name] == pytest.approx(np.quantile(arr, p), abs=1e-12)


def test_summarize_and_histogram(spark):
    df = spark.createDataFrame([(float(i),) for i in range(10)] + [(None,)], "x double")
    s = summarize(df, ["x"]).first()
    assert (s.n, s.n_missing, s.n_zero, s.min, s.max) == (10, 1, 1, 0.0, 9.0)
    assert s.p50 == pytest.approx(4.5) and s.std == pytest.approx(np.std(np.arange(10), ddof=1))
    h = histogram(df, "x", 4).orderBy("bin").collect()
    assert [r.n for r in h] == [3, 2, 2, 3] and sum(r.n for r in h) == 10


def test_population_zscores(spark):
    df = spark.createDataFrame([(2.0,), (4.0,), (None,)], "c double")
    got = {r.c: r.z for r in population_zscores(df, {"c": "z"}).collect()}
    assert got == {2.0: -1.0, 4.0: 1.0, None: None}


def test_exact_quantiles_count_a_hot_value_once(spark):
    values = [1.0] * 500 + [2.0, 5.0, -3.0] * 100
    df = spark.createDataFrame([(None, v) for v in values] + [("x", None), ("y", 4.0)], "g string, v double")
    got = {r.g: (r.lo, r.hi) for r in exact_quantiles(df, "v", {"lo": 0.1, "hi": 0.77}, ["g"]).collect()}
    assert got == {None: (np.quantile(values, 0.1), np.quantile(values, 0.77)), "y": (4.0, 4.0)}
