"""Text cleaning expressions and column-name normalisation."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Python's str.strip() removes Unicode white space plus the ASCII separators \x1c-\x1f.
_EDGE_WS = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+\z"

TWO_LETTERS = r"^[A-Za-z]{2}\z"
YEAR_MONTH = r"^[0-9]{4}-[0-9]{2}\z"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing white space of any kind (tabs and newlines too)."""
    return F.regexp_replace(col_of(c), _EDGE_WS, "")


def empty_to_null(c: str | Column) -> Column:
    """Empty string becomes NULL; anything else is kept as is."""
    return F.nullif(col_of(c), F.lit(""))


def trimmed(c: str | Column) -> Column:
    """Trim white space of any kind from both ends; sources pad codes with spaces and
    no-break spaces alike."""
    return strip_ws(c)


def clean_text(c: str | Column) -> Column:
    """Trim blanks; an empty result becomes NULL."""
    return F.nullif(trimmed(c), F.lit(""))


def clean_code(c: str | Column) -> Column:
    """Trimmed, upper-cased code; blank becomes NULL."""
    return F.upper(clean_text(c))


def is_two_letter_code(c: str | Column) -> Column:
    return F.coalesce(trimmed(c).rlike(TWO_LETTERS), F.lit(False))


def is_year_month(c: str | Column) -> Column:
    return F.coalesce(trimmed(c).rlike(YEAR_MONTH), F.lit(False))


def first_of_month(period: str | Column) -> Column:
    """'YYYY-MM' text to the first day of that month (NULL when the month number is invalid)."""
    return F.try_to_date(F.concat(trimmed(period), F.lit("-01")), "yyyy-MM-dd")


def year_month_text(d: str | Column) -> Column:
    return F.date_format(col_of(d), "yyyy-MM")


def redact_api_key(url: str | Column) -> Column:
    """Replace every value after 'api_key=' up to the next '&' (or the end) by REDACTED."""
    return F.regexp_replace(col_of(url), r"api_key=[^&]*", "api_key=REDACTED")


def snake_case(name: str) -> str:
    """Header as a column name: 'Facility Size (Sq Ft)' gives 'facility_size_sq_ft'.

    Only letters, digits and underscores stay; a run of white space becomes one underscore,
    and of neighbouring underscores every pair becomes one ('a____b' gives 'a__b')."""
    kept = "".join(ch for ch in name.lower().strip() if ch.isalnum() or ch.isspace() or ch == "_")
    return "_".join(re.split(r"\s+", kept)).replace("__", "_")


# Where a word starts inside a camel-case name: at a capital before a small letter, or after a small letter or digit.
_CAMEL_START = re.compile(r"(?<!^)(?=[A-Z][a-z])|(?<=[a-z0-9])(?=[A-Z])")


def normalize_source_name(name: str) -> str:
    """API field name as a raw column candidate: 'stateDescription' gives 'state_description'."""
    words = _CAMEL_START.sub("_", name.strip().translate({ord("-"): "_", ord(" "): "_"}))
    return re.sub("__+", "_", words).lower()


def resolve_source_name(name: str, raw_columns: list[str], overrides: dict[str, str] | None = None) -> str | None:
    """Raw column a source field fills: the normalised name itself, else the raw column
    equal to it without underscores, else an explicit override, else None."""
    resolved = normalize_source_name(name)
    if resolved in raw_columns:
        return resolved
    squashed = resolved.replace("_", "")
    if squashed in raw_columns:
        return squashed
    if overrides and resolved in overrides:
        return overrides[resolved]
    return None


def match_ignoring_underscores(name: str, raw_columns: list[str]) -> str | None:
    """Raw column whose name equals `name` once underscores are removed from both."""
    key = name.replace("_", "")
    for raw in raw_columns:
        if raw.replace("_", "") == key:
            return raw
    return None
