"""Wild cluster bootstrap of one coefficient, for panels with few clusters.

The usual clustered p-value needs many clusters. Here the model without the tested regressor is taken as
true, the residuals of each whole cluster keep or change their sign at random, and the full model is fitted
to every such outcome. Since signs only reweigh sums per cluster, no draw goes back to the rows: Spark
works out the sums once, and deals the draws out over its tasks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattpanel.plans import regression as R

DRAWS = 9999
#: Values this close, relative to the larger, count as equal.
TOLERANCE = 1e-9
#: The test is for few clusters: more entity-periods than this are refused, as every task holds them.
MOST_CELLS = 2_000_000
SCHEMA = "coef double, t_stat double, n_states bigint, p_two_sided double, p_one_sided double, reject_h0 boolean"


def _draw_statistics(full: R.PanelFit, null: R.PanelFit, param: str):
    """A function from signs (draws x entities) to the t statistics of `param`, and the entities in order."""
    slopes, tested = full.xtx_inv[1:, 1:], full.names.index(param)
    own = slopes[tested]
    rows = null.scored.withColumn("_x", sum((F.lit(float(a)) * F.col(f"{x}_dd") for a, x in zip(own, full.names, strict=True)), F.lit(0.0)))
    products = {f"xx{i}": F.sum(F.col("_x") * F.col(f"{x}_dd")) for i, x in enumerate(full.names)}
    products |= {f"xu{i}": F.sum(F.col(f"{x}_dd") * F.col("_e")) for i, x in enumerate(full.names)}
    sums = rows.groupBy(R.ENTITY).agg(*[e.alias(k) for k, e in products.items()]).orderBy(R.ENTITY).collect()
    entities = [r[R.ENTITY] for r in sums]
    xx, xu = (np.array([[r[f"{k}{i}"] for i in range(len(own))] for r in sums]) for k in ("xx", "xu"))
    if full.n_entities * full.n_periods > MOST_CELLS:
        raise R.RegressionError("too many clusters for a bootstrap; use the clustered covariance")
    cells = rows.groupBy(R.ENTITY, R.TIME).agg(F.count("*").alias("n"), F.sum("_x").alias("x"), F.sum("_e").alias("u")).collect()
    place = {v: {k: i for i, k in enumerate(sorted({c[v] for c in cells}))} for v in (R.ENTITY, R.TIME)}
    n, x, u = np.zeros((3, len(place[R.ENTITY]), len(place[R.TIME])))
    for c in cells:
        at = place[R.ENTITY][c[R.ENTITY]], place[R.TIME][c[R.TIME]]
        n[at], x[at], u[at] = c["n"], c["x"], c["u"]
    # a period's share of the drawn residuals, once entity effects are out
    periods = np.linalg.pinv(np.diag(n.sum(0)) - (n / n.sum(1)[:, None]).T @ n, rcond=1e-12, hermitian=True)
    effects = u @ periods @ x.T
    scale = full.n / full.df
    moved, own_scores = xu @ slopes, xu @ own

    def statistics(signs: np.ndarray) -> np.ndarray:
        change = signs @ moved
        scores = signs * own_scores - signs @ effects - change @ xx.T
        error = np.sqrt(scale * (scores**2).sum(1))
        coef = change[:, tested]
        return np.divide(coef, error, out=np.full(len(coef), np.nan), where=error > TOLERANCE * np.abs(coef))

    return statistics, entities


def wild_cluster_test(sample: DataFrame, param: str = "exposure_w", draws: int = DRAWS, alpha: float = 0.05) -> DataFrame:
    """One row: the coefficient, its t statistic clustered by state, and the shares of draws that reach it.

    The sign of a state in a draw comes from a hash of both, so every run gives the same answer. Without a
    t statistic the shares are NULL; a draw without one doesn't count as reaching it."""
    spark = sample.sparkSession
    absorbed = R.absorb_two_way(sample, ["y", *R.REGRESSORS])
    full = R.fit_two_way(absorbed, "y", R.REGRESSORS)
    states = full.n_entities
    if param not in full.names:
        return spark.createDataFrame([(None, None, states, None, None, None)], SCHEMA)
    row = R.coefficient_rows(full, R.covariance(full, "entity"))[full.params.index(param)]
    coef, t = row[1], row[3]
    if t is None:
        return spark.createDataFrame([(coef, None, states, None, None, None)], SCHEMA)
    null = R.fit_two_way(absorbed, "y", [x for x in full.names if x != param])
    statistics, entities = _draw_statistics(full, null, param)

    def draw(batches):
        for batch in batches:
            signs = np.where(np.array(batch.column(0).to_pylist(), bool), 1.0, -1.0)
            yield pa.RecordBatch.from_pydict({"t": pa.array(statistics(signs), pa.float64())})

    digit = F.transform(F.lit(entities), lambda s: F.substring(F.sha2(F.concat(F.col("id").cast("string"), F.lit(":"), s), 256), 1, 1) < "8")
    drawn = spark.range(1, draws + 1).select(digit.alias("plus")).mapInArrow(draw, "t double").where("not isnan(t)")
    least = abs(t) * (1 - TOLERANCE)
    both, above = drawn.agg(F.count_if(F.abs("t") >= least), F.count_if(F.col("t") >= (least if t > 0 else t * (1 + TOLERANCE)))).first()
    one_sided = above / draws
    return spark.createDataFrame([(coef, t, states, both / draws, one_sided, coef > 0 and one_sided < alpha)], SCHEMA)
