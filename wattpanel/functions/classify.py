"""Rule-based classifications: fuel groups and facility size classes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattpanel.functions.text import col_of, strip_ws

# Name fragments that mark a renewable fuel.
RENEWABLE_MARKERS = ["renewable", "wind", "solar", "hydro", "geothermal", "biomass"]

# Fuel groups kept in the controls, and the labels of the fuel dimension.
FUEL_DIMENSION = [
    ("TOTAL", "Total generation", "total"),
    ("COAL", "Coal generation", "coal"),
    ("GAS", "Natural gas generation", "gas"),
    ("NUCLEAR", "Nuclear generation", "nuclear"),
    ("RENEW", "Renewable generation", "renew"),
]

# Size classes by capacity: upper MW bound (inclusive), label, rank.
SIZE_CLASSES = [
    (10.0, "Small", 2),
    (50.0, "Medium", 3),
    (100.0, "Large", 4),
    (999.0, "Hyperscale", 5),
]
SIZE_UNKNOWN = ("Unknown", 1)
SIZE_TOP = ("Mega campus", 6)


def fuel_group(code: str | Column, name: str | Column) -> Column:
    """First matching rule on the lower-cased name: total, coal, gas, nuclear, renew, else other."""
    n = F.coalesce(F.lower(col_of(name)), F.lit(""))
    renew = None
    for marker in RENEWABLE_MARKERS:
        cond = n.contains(marker)
        renew = cond if renew is None else (renew | cond)
    return (
        F.when((F.upper(col_of(code)) == "ALL") | n.startswith("all fuels"), "total")
        .when(n.contains("coal"), "coal")
        .when(n.contains("natural gas"), "gas")
        .when(n.contains("nuclear"), "nuclear")
        .when(renew, "renew")
        .otherwise("other")
    )


def size_class(mw: str | Column) -> Column:
    """struct(label, rank) from capacity; NULL or <= 0 is Unknown, above 999 Mega campus."""
    m = col_of(mw)
    label = F.when(m.isNull() | (m <= 0), F.lit(SIZE_UNKNOWN[0]))
    rank = F.when(m.isNull() | (m <= 0), F.lit(SIZE_UNKNOWN[1]))
    for bound, name, r in SIZE_CLASSES:
        label = label.when(m <= bound, F.lit(name))
        rank = rank.when(m <= bound, F.lit(r))
    return F.struct(label.otherwise(F.lit(SIZE_TOP[0])).alias("label"), rank.otherwise(F.lit(SIZE_TOP[1])).alias("rank"))


def reconciled_label(source_label: str | Column, derived_label: str | Column) -> Column:
    """Source label wins unless NULL, blank or containing 'unknown' in any case."""
    s = strip_ws(col_of(source_label))
    bad = s.isNull() | (s == "") | F.lower(s).contains("unknown")
    return F.when(bad, col_of(derived_label)).otherwise(s)


def reconciled_rank(source_rank: str | Column, derived_rank: str | Column) -> Column:
    """Source number wins unless NULL or 1 (unknown)."""
    s = col_of(source_rank)
    return F.when(s.isNull() | (s == 1), col_of(derived_rank)).otherwise(s).cast("int")
