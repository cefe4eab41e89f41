"""Numeric coercion of delivered text, in the three strengths the sources need."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattpanel.functions.text import col_of, strip_ws

# A decimal number with optional sign and exponent; rejects NaN, infinity and Java suffixes like '5d'.
DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
PLAIN_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"

# Case-insensitive tokens that mean "no value" in model features.
NULL_TOKENS = ["na", "n/a", "nan", "none", "null", "unknown"]


def _as_double_if(s: Column, pattern: str) -> Column:
    """The number, unless the text is none or its value is beyond a double ('1e999')."""
    return F.when(s.rlike(pattern), finite_or_null(s.try_cast("double")))


def strict_number(c: str | Column) -> Column:
    """Remove commas and all white space; the rest must be a decimal number, else NULL.
    '1,200' -> 1200, '1 200' -> 1200, '$12.3' -> NULL, '5d' -> NULL, '1e3' -> 1000."""
    s = F.regexp_replace(col_of(c).cast("string"), r"(?U)[,\s]", "")
    return _as_double_if(s, DECIMAL)


def lenient_number(c: str | Column) -> Column:
    """Delete every character except digits, '.', '-', '+', then read a number, else NULL.
    '$12.3' -> 12.3, '1e3' -> 13, '29,808.25' -> 29808.25."""
    s = F.regexp_replace(col_of(c).cast("string"), r"[^0-9.+\-]", "")
    return _as_double_if(s, PLAIN_DECIMAL)


def is_plain_number(c: str | Column) -> Column:
    """Trimmed text already reads as a plain decimal number."""
    return F.coalesce(strip_ws(col_of(c).cast("string")).rlike(PLAIN_DECIMAL), F.lit(False))


def feature_number(c: str | Column) -> Column:
    """Model-feature coercion: trim; null tokens or empty -> NULL; remove commas only;
    the rest must be a decimal number ('1 200' -> NULL, '12-18' -> NULL)."""
    t = strip_ws(col_of(c).cast("string"))
    s = F.regexp_replace(t, ",", "")
    return F.when(~F.lower(t).isin(NULL_TOKENS) & (t != ""), _as_double_if(s, DECIMAL))


def rounded_int(c: str | Column) -> Column:
    """Strict number rounded half to even, as an integer ('6.0' -> 6, '2.5' -> 2, '3.5' -> 4)."""
    return F.bround(strict_number(c)).try_cast("int")


def finite_or_null(c: str | Column) -> Column:
    """NaN and +-infinity become NULL."""
    x = col_of(c).cast("double")
    return F.when(F.abs(x) < F.lit(float("inf")), x)
