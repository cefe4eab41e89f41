"""Take several overlapping indicator sets out of columns exactly, one of them of any size.

The large effect goes by subtracting means. What the small ones explain beyond it follows from one system
with a row for each of their levels, which Spark sums up from the distinct combinations of levels and the
driver solves. Means are joined back from partial sums, so a level that holds a large share of all rows
fills no task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattpanel.plans.regression import RegressionError
from wattpanel.sources.store import materialize

#: The driver solves a system of this many levels at most; effects with more belong in `large`.
MOST_LEVELS = 5000


def _level(number: int, effect: Sequence[str]) -> Column:
    """One text for each value of an effect; NULL is a value."""
    return F.to_json(F.array(F.lit(str(number)), *[F.col(c).cast("string") for c in effect]))


def _system(combinations: DataFrame, keys: Sequence[str], places: dict[str, int]) -> np.ndarray:
    """Products of the small effects' indicators, less what the large effect explains of them."""
    levels = combinations.select("_group", "rows", F.array(*keys).alias("levels")).withColumn("a", F.explode("levels"))
    together = levels.select("a", F.explode("levels").alias("b"), F.col("rows").cast("double").alias("x"))
    held = levels.groupBy("_group", "a").agg(F.sum("rows").alias("n"))
    sizes = combinations.groupBy("_group").agg(F.sum("rows").alias("size"))
    other = held.select("_group", F.col("a").alias("b"), F.col("n").alias("n_b"))
    explained = held.join(sizes, "_group").join(other, "_group").select("a", "b", (-F.col("n") * F.col("n_b") / F.col("size")).alias("x"))
    out = np.zeros((len(places), len(places)))
    for r in together.unionAll(explained).groupBy("a", "b").agg(F.sum("x").alias("x")).collect():
        out[places[r["a"]], places[r["b"]]] = r["x"]
    return out


def absorb_effects(rows: DataFrame, cols: Sequence[str], large: Sequence[str], small: Sequence[Sequence[str]]) -> DataFrame:
    """Add `<c>_dd`: what is left of each column after least squares on indicators of every effect.

    An effect is a list of columns; each combination of their values has an indicator. One value of
    `large` should meet few levels of the `small` effects. NULLs in `cols` are not allowed."""
    keys = [f"_level{i}" for i in range(len(small))]
    found = materialize(rows.select(
        "*", _level(0, large).alias("_group"), *[_level(i, e).alias(k) for i, (k, e) in enumerate(zip(keys, small, strict=True))]), "effects")
    combinations = materialize(found.groupBy("_group", *keys).agg(F.count("*").alias("rows"), *[F.sum(F.col(c).cast("double")).alias(f"s_{c}") for c in cols]), "level-combinations")
    means = combinations.groupBy("_group").agg(*[(F.sum(f"s_{c}") / F.sum("rows")).alias(f"m_{c}") for c in cols])
    centred = materialize(combinations.join(means, "_group").withColumns({f"s_{c}": F.col(f"s_{c}") - F.col("rows") * F.col(f"m_{c}") for c in cols}), "centred-sums")
    level_sums = centred.select(F.explode(F.array(*keys)).alias("level"), *[f"s_{c}" for c in cols]).groupBy("level").agg(*[F.sum(f"s_{c}") for c in cols])
    sums = level_sums.orderBy("level").limit(MOST_LEVELS + 1).collect()
    if len(sums) > MOST_LEVELS:
        raise RegressionError(f"the small effects have more than {MOST_LEVELS} levels")
    places = {r["level"]: i for i, r in enumerate(sums)}
    right = np.array([r[1:] for r in sums]).reshape(len(sums), len(cols))
    effects = np.linalg.pinv(_system(centred, keys, places), rcond=1e-12, hermitian=True) @ right if sums else right
    table = rows.sparkSession.createDataFrame(
        [(level, [float(x) for x in effects[i]]) for level, i in places.items()], "level string, effects array<double>")

    told = centred
    for key in keys:
        told = told.join(F.broadcast(table.select(F.col("level").alias(key), F.col("effects").alias(f"{key}_is"))), key)
    told = told.withColumns({f"e_{c}": reduce(add, (F.col(f"{k}_is")[j] for k in keys)) for j, c in enumerate(cols)})
    told = materialize(told.drop(*[f"{k}_is" for k in keys]), "level-effects")
    usual = told.groupBy("_group").agg(*[(F.sum(F.col("rows") * F.col(f"e_{c}")) / F.sum("rows")).alias(f"u_{c}") for c in cols])
    explained = told.join(usual, "_group").select("_group", *keys, *[(F.col(f"m_{c}") + F.col(f"e_{c}") - F.col(f"u_{c}")).alias(f"_x_{c}") for c in cols])
    left = found.join(explained, ["_group", *keys]).withColumns({f"{c}_dd": F.col(c) - F.col(f"_x_{c}") for c in cols})
    return materialize(left.drop("_group", *keys, *[f"_x_{c}" for c in cols]), "effects-absorbed")
