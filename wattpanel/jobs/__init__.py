"""Named jobs: each takes (spark, landing folder) and returns a DataFrame.

A landing folder holds the landed tables as `<name>.parquet` (facility_sheet,
retail_pages, ops_pages, ops_records). The jobs are the library's entry points for
scheduled runs and for checking results table by table.
"""

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Reference SQL (DuckDB dialect, landed tables as views named after them) stating
    what some jobs return, keyed by job name; used to test the Spark jobs."""
    folder = resources.files(__package__) / "sql"
    return {p.name[: -len(".sql")]: p.read_text() for p in folder.iterdir() if p.name.endswith(".sql")}
