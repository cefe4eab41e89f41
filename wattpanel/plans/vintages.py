"""Compare the analysis panel of an earlier date with the present one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY = ["state_code", "month_date"]
MEASURES = {"price": "res_price_cents_kwh", "sales": "res_sales_mkwh", "exposure": "dc_mw_per_res_mkwh"}
TOLERANCE = 1e-9


def differs(then: str, now: str) -> Column:
    """One of them is NULL, or they differ by more than the tolerance of the larger magnitude."""
    a, b = F.col(then), F.col(now)
    apart = F.abs(a - b) > TOLERANCE * F.greatest(F.abs(a), F.abs(b))
    return (a.isNull() != b.isNull()) | F.coalesce(apart, F.lit(False))


def panel_changes(earlier: DataFrame, current: DataFrame) -> DataFrame:
    """One row per present state and month: 'added' since, 'revised' or the 'same', with both sets of values."""
    then = earlier.select(*KEY, *[F.col(c).alias(f"{m}_then") for m, c in MEASURES.items()], F.lit(True).alias("known"))
    now = current.select(*KEY, *[F.col(c).alias(f"{m}_now") for m, c in MEASURES.items()])
    revised = F.lit(False)
    for m in MEASURES:
        revised = revised | differs(f"{m}_then", f"{m}_now")
    change = F.when(F.col("known").isNull(), "added").when(revised, "revised").otherwise("same")
    values = [f"{m}_{when}" for m in MEASURES for when in ("then", "now")]
    return now.join(then, KEY, "left").select(*KEY, change.alias("change"), *values)
