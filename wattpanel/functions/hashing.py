"""Change-detection hash of delivered rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattpanel.functions.text import col_of, strip_ws


def row_hash(cols: list[str | Column], sep: str = "|") -> Column:
    """Lowercase SHA-256 hex of the stripped text values joined by `sep`, NULL taken as empty.
    Hash delivered text, before any numeric coercion."""
    parts = [F.coalesce(strip_ws(col_of(c).cast("string")), F.lit("")) for c in cols]
    return F.sha2(F.concat_ws(sep, *parts), 256)
