"""Every gate with a passing and a failing table, and table profiles worked out by hand."""

import pytest

from wattpanel.operators import profile as P
from wattpanel.operators import quality as Q


@pytest.fixture(scope="module")
def table(spark):
    return spark.createDataFrame([("a", 1, 0.5), ("a", 2, -0.5), ("a", 2, -0.5), (None, 3, None)], "k string, n int, x double")


def outcome(gates):
    return [(r.value, r.passed) for r in gates.collect()]


def test_gates_pass_at_their_limit_and_fail_beyond(spark, table):
    assert outcome(Q.rowcount_gate(table, "t", 4, 4)) == [(4.0, True)]
    assert outcome(Q.rowcount_gate(table, "t", 5)) == outcome(Q.rowcount_gate(table, "t", None, 3)) == [(4.0, False)]
    assert outcome(Q.unique_key_gate(table, "t", ["n"])) == [(1.0, False)]
    assert outcome(Q.unique_key_gate(table.dropDuplicates(), "t", ["k", "n"])) == [(0.0, True)]
    assert outcome(Q.null_rate_gates(table, "t", {"k": 0.25, "x": 0.2})) == [(0.25, True), (0.25, False)]
    assert outcome(Q.null_rate_gates(table.limit(0), "t", {"k": 0.0})) == [(0.0, True)]
    assert outcome(Q.nonnegative_gates(table, "t", ["n", "x"])) == [(0.0, True), (2.0, False)]
    assert outcome(Q.range_gates(table, "t", ["x"])) == [(2.0, False)]
    assert outcome(Q.range_gates(table, "t", ["x"], -0.5, 0.5)) == [(0.0, True)]


def test_a_failed_gate_raises_and_names_itself(table):
    good, bad = Q.rowcount_gate(table, "enough", 1), Q.rowcount_gate(table, "scarce", 9)
    assert Q.raise_on_failure(good).count() == 1
    with pytest.raises(Q.GateFailure, match="scarce"):
        Q.raise_on_failure(Q.union_gates([good, bad]))
    Q.check_required_columns(["a", "b"], ["b"], "source")
    with pytest.raises(Q.GateFailure, match="c, d"):
        Q.check_required_columns(["a", "b"], ["a", "c", "d"], "source")


def test_profiles_count_rows_keys_and_missing_values(spark, table):
    assert tuple(P.dataset_overview(table, "t").first()) == ("t", 4, 3, 1, 2, 2 / 12)
    assert tuple(P.dataset_overview(table.limit(0), "t").first()) == ("t", 0, 3, 0, 0, 0.0)
    rows = [tuple(r) for r in P.column_profile(table).collect()]
    assert rows == [("x", "double", 1, 0.25, 2), ("k", "string", 1, 0.25, 1), ("n", "int", 0, 0.0, 3)]
    got = {(r.metric, r.subject): r.value for r in P.key_overview(table, ["k", "n"], "t", 2).collect()}
    assert got == {("duplicate_key_rows", "t"): 1.0, ("null_key_rows", "t"): 1.0, ("pct_missing", "k"): 25.0, ("pct_missing", "x"): 25.0}
    long = spark.createDataFrame([("x" * 100 + e,) for e in "aab"], "body string")
    assert P.dataset_overview(long, "t").first().n_duplicate_rows == 1 and P.column_profile(long).first().n_unique == 2
