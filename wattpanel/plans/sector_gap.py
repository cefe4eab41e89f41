"""Do homes and shops pay more than industry as data centers open in their state?

Industry's price in the same state and month stands for all that moves prices there, so only the gap
between sectors counts.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattpanel.functions.coerce import finite_or_null
from wattpanel.functions.distributions import t_two_sided_p
from wattpanel.plans.effects import absorb_effects

STATE, MONTH, SECTOR = "state_code", "month_date", "sector_code"
BASE_SECTOR = "IND"
SECTORS = ["RES", "COM"]
SECTOR_EFFECTS = [[STATE, SECTOR], [MONTH, SECTOR]]
#: Share of a regressor's variation that must be left for it to count as not explained by the effects.
LEAST_LEFT = 1e-12
SCHEMA = "sector_code string, coef double, std_err double, t_stat double, p_value double, nobs bigint, n_states bigint"


def sector_sample(prices: DataFrame, exposure: DataFrame) -> DataFrame:
    """Finite prices `y` of the three sectors where the state's `exposure_w` is known that month, and the exposure
    once for each sector but industry, 0 in the others' rows."""
    rows = prices.where(F.col(SECTOR).isin(*SECTORS, BASE_SECTOR)).withColumn("y", finite_or_null("price_cents_kwh")).where("y is not null")
    known = exposure.where("exposure_w is not null").select(STATE, MONTH, "exposure_w")
    own = [F.when(F.col(SECTOR) == s, F.col("exposure_w")).otherwise(0.0).alias(s) for s in SECTORS]
    return rows.join(known, [STATE, MONTH]).select(STATE, MONTH, SECTOR, "y", *own)


def sector_price_gap(sample: DataFrame) -> DataFrame:
    """Per sector the price change with exposure, beyond industry's: least squares with effects for state and
    month, state and sector, month and sector; standard errors clustered by state.

    A coefficient that the data don't determine is NULL."""
    rows = absorb_effects(sample, ["y", *SECTORS], [STATE, MONTH], SECTOR_EFFECTS)
    pairs = [(a, b) for a in ["y", *SECTORS] for b in SECTORS]
    products = [F.coalesce(F.sum(F.col(f"{a}_dd") * F.col(f"{b}_dd")), F.lit(0.0)).alias(f"{a}_{b}") for a, b in pairs]
    whole = [F.coalesce(F.var_pop(s) * F.count("*"), F.lit(0.0)).alias(f"all_{s}") for s in SECTORS]
    sums = rows.agg(F.count("*").alias("nobs"), F.count_distinct(STATE).alias("states"), *products, *whole).first()
    kept = [s for s in SECTORS if sums[f"{s}_{s}"] > LEAST_LEFT * sums[f"all_{s}"]]
    gram = np.array([[sums[f"{a}_{b}"] for b in kept] for a in kept]).reshape(len(kept), len(kept))
    unit = np.sqrt(np.diag(gram))
    if kept and np.linalg.matrix_rank(gram / np.outer(unit, unit), tol=1e-9, hermitian=True) < len(kept):
        kept = []
    found = {}
    if kept:
        inverse = np.linalg.inv(gram / np.outer(unit, unit)) / np.outer(unit, unit)
        beta = inverse @ np.array([sums[f"y_{s}"] for s in kept])
        residual = F.col("y_dd") - sum((F.lit(float(b)) * F.col(f"{s}_dd") for b, s in zip(beta, kept, strict=True)), F.lit(0.0))
        scores = rows.groupBy(STATE).agg(*[F.sum(F.col(f"{s}_dd") * residual).alias(s) for s in kept])
        meat = scores.agg(*[F.sum(F.col(a) * F.col(b)) for a in kept for b in kept]).first()
        groups = sums["states"]
        spread = inverse @ np.reshape(meat, gram.shape) @ inverse * groups / (groups - 1) if groups > 1 else np.full(gram.shape, np.nan)
        for i, s in enumerate(kept):
            error = float(np.sqrt(spread[i, i])) if spread[i, i] > 0 else None
            t = float(beta[i]) / error if error else None
            found[s] = (float(beta[i]), error, t, t_two_sided_p(t, groups - 1) if error else None)
    out = [(s, *found.get(s, (None,) * 4), sums["nobs"], sums["states"]) for s in SECTORS]
    return sample.sparkSession.createDataFrame(out, SCHEMA)
