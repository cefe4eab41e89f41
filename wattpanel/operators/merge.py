"""Upserts, guarded merges, insert-only loads and surrogate keys as joins.

Parquet files have no MERGE, so every operator returns the new table state as a
DataFrame; the caller writes it to a fresh path (see `wattpanel.sources.store`).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _null_safe_on(left: DataFrame, right: DataFrame, keys: Sequence[str], right_prefix: str) -> Column:
    conds = [left[k].eqNullSafe(right[f"{right_prefix}{k}"]) for k in keys]
    return reduce(lambda a, b: a & b, conds)


def upsert(target: DataFrame | None, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Batch rows replace stored rows with the same key (NULL values overwrite); other
    stored rows stay; nothing is deleted. Applying the same batch twice equals once."""
    if target is None:
        return batch
    batch_keys = batch.select(*[F.col(k).alias(f"_b_{k}") for k in keys])
    kept = target.join(batch_keys, _null_safe_on(target, batch_keys, keys, "_b_"), "left_anti")
    return kept.unionByName(batch.select(*target.columns))


def insert_absent(target: DataFrame | None, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Insert only batch rows whose key is not stored yet (ON CONFLICT DO NOTHING)."""
    if target is None:
        return batch
    stored_keys = target.select(*[F.col(k).alias(f"_t_{k}") for k in keys])
    new = batch.join(stored_keys, _null_safe_on(batch, stored_keys, keys, "_t_"), "left_anti")
    return target.unionByName(new.select(*target.columns))


def merge(
    target: DataFrame | None,
    batch: DataFrame,
    keys: Sequence[str],
    rules: Mapping[str, str | Column] | None = None,
    guard: Column | None = None,
) -> DataFrame:
    """Upsert with per-column rules applied where a batch row meets a stored row.

    rules: column -> 'new' (default), 'old' (keep the stored value), 'new_else_old',
    or a Column expression over `new.<col>` / `old.<col>`. `guard` is a condition on
    the stored row (`old.<col>`); where it is false the stored row stays unchanged.
    Unmatched batch rows are inserted as they are; unmatched stored rows stay.
    """
    if target is None:
        return batch
    rules = dict(rules or {})
    cols = target.columns
    old = target.withColumn("_old", F.lit(True)).alias("old")
    new = batch.select(*cols).withColumn("_new", F.lit(True)).alias("new")
    on = reduce(lambda a, b: a & b, [F.col(f"old.{k}").eqNullSafe(F.col(f"new.{k}")) for k in keys])
    j = old.join(new, on, "full_outer")
    has_old = F.col("old._old").isNotNull()
    has_new = F.col("new._new").isNotNull()
    apply = has_new & has_old
    if guard is not None:
        apply = apply & F.coalesce(guard, F.lit(False))
    out = []
    for c in cols:
        o, n = F.col(f"old.{c}"), F.col(f"new.{c}")
        if c in keys:
            out.append(F.when(has_old, o).otherwise(n).alias(c))
            continue
        rule = rules.get(c, "new")
        if isinstance(rule, Column):
            merged = rule
        elif rule == "old":
            merged = o
        elif rule == "new_else_old":
            merged = F.coalesce(n, o)
        else:
            merged = n
        out.append(F.when(apply, merged).when(has_old, o).otherwise(n).alias(c))
    return j.select(*out)


def assign_surrogate_keys(
    stored: DataFrame | None, natural: DataFrame, key: str, sk: str
) -> DataFrame:
    """Return (sk, key) for every natural key: stored keys keep theirs, new keys get
    consecutive integers above the stored maximum in ascending key order.

    Meant for dimensions, whose distinct key count is bounded by the domain (states,
    months, sectors), so numbering the new keys in one ordered window is cheap.
    """
    keys = natural.select(key).where(F.col(key).isNotNull()).distinct()
    if stored is None:
        numbered = keys.withColumn(sk, F.row_number().over(Window.orderBy(key)).cast("long"))
        return numbered.select(sk, key)
    old = stored.select(sk, key)
    new = keys.join(old.select(key), key, "left_anti")
    top = old.agg(F.coalesce(F.max(sk), F.lit(0))).first()[0]
    numbered = new.withColumn(sk, (F.lit(top) + F.row_number().over(Window.orderBy(key))).cast("long"))
    return old.unionByName(numbered.select(sk, key))
