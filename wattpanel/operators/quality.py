"""Data-quality gates. Every gate returns rows of (check, subject, value, threshold, passed);
all scalar checks of one table share one aggregation, and `raise_on_failure` stops a run."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GATE_COLUMNS = ["check", "subject", "value", "threshold", "passed"]


class GateFailure(RuntimeError):
    """Raised when a data-quality gate fails."""


def bounds_text(lo: float | int | None, hi: float | int | None) -> str:
    return f"{'' if lo is None else lo}..{'' if hi is None else hi}"


def _within(value: Column, lo, hi) -> Column:
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (value >= F.lit(lo))
    if hi is not None:
        cond = cond & (value <= F.lit(hi))
    return cond


def _rows(agg: DataFrame, entries: list[tuple[str, str, Column, str, Column]]) -> DataFrame:
    structs = [
        F.struct(
            F.lit(check).alias("check"), F.lit(subject).alias("subject"), value.cast("double").alias("value"),
            F.lit(threshold).alias("threshold"), passed.alias("passed"),
        )
        for check, subject, value, threshold, passed in entries
    ]
    return agg.select(F.explode(F.array(*structs)).alias("_g")).select("_g.*")


def rowcount_gate(df: DataFrame, subject: str, lo: int | None = None, hi: int | None = None) -> DataFrame:
    agg = df.agg(F.count(F.lit(1)).alias("_n"))
    n = F.col("_n")
    return _rows(agg, [("rowcount", subject, n, bounds_text(lo, hi), _within(n, lo, hi))])


def unique_key_gate(df: DataFrame, subject: str, keys: Sequence[str]) -> DataFrame:
    """Number of key groups occurring more than once (NULL equal to NULL)."""
    dup = df.groupBy(*keys).count().where(F.col("count") > 1).agg(F.count(F.lit(1)).alias("_d"))
    d = F.col("_d")
    return _rows(dup, [("unique_key", subject, d, "0", d == 0)])


def null_rate_gates(df: DataFrame, table: str, limits: Mapping[str, float]) -> DataFrame:
    """NULL share per column (0 for an empty table); fails only strictly above the limit."""
    agg = df.agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(F.col(c).isNull()).alias(f"_null_{c}") for c in limits],
    )
    entries = []
    for c, limit in limits.items():
        rate = F.coalesce(F.try_divide(F.col(f"_null_{c}"), F.nullif(F.col("_n"), F.lit(0))), F.lit(0.0))
        entries.append(("null_rate", f"{table}.{c}", rate, f"{limit}", rate <= F.lit(limit)))
    return _rows(agg, entries)


def nonnegative_gates(df: DataFrame, table: str, cols: Sequence[str]) -> DataFrame:
    """Count of values below 0 per column; NULL passes."""
    agg = df.agg(*[F.count_if(F.col(c) < 0).alias(f"_neg_{c}") for c in cols])
    return _rows(agg, [("nonnegative", f"{table}.{c}", F.col(f"_neg_{c}"), "0", F.col(f"_neg_{c}") == 0) for c in cols])


def range_gates(df: DataFrame, table: str, cols: Sequence[str], lo: float = 0.0, hi: float = 1.0) -> DataFrame:
    """Count of non-NULL values outside [lo, hi] per column."""
    agg = df.agg(*[F.count_if(~F.col(c).between(lo, hi)).alias(f"_out_{c}") for c in cols])
    thr = f"[{lo:g},{hi:g}]"
    return _rows(agg, [("range", f"{table}.{c}", F.col(f"_out_{c}"), thr, F.col(f"_out_{c}") == 0) for c in cols])


def union_gates(gates: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), gates).select(*GATE_COLUMNS)


def failed(gates: DataFrame) -> list[tuple]:
    """The failing gate rows (a small result: one row per gate)."""
    return [tuple(r) for r in gates.where(~F.coalesce(F.col("passed"), F.lit(False))).collect()]


def raise_on_failure(gates: DataFrame) -> DataFrame:
    bad = failed(gates)
    if bad:
        raise GateFailure(f"{len(bad)} quality gate(s) failed: {bad}")
    return gates


def missing_columns(columns: Sequence[str], required: Sequence[str]) -> list[str]:
    have = set(columns)
    return [c for c in required if c not in have]


def check_required_columns(columns: Sequence[str], required: Sequence[str], source: str) -> None:
    """Raise naming every missing required column."""
    missing = missing_columns(columns, required)
    if missing:
        raise GateFailure(f"{source} is missing required columns: {', '.join(missing)}")
