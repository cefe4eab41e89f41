"""Landed source tables, read column-pruned so Catalyst pushes projections into the scan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The landed tables this library reads.
LANDED_TABLES = ("facility_sheet", "retail_pages", "ops_pages", "ops_records")


def read_landed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One landed table stored as `<folder>/<name>.parquet`."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_csv_export(spark: SparkSession, path: str) -> DataFrame:
    """A headered facility CSV export, every field as text; quoted fields may hold line breaks."""
    return (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("inferSchema", False)
        .csv(path)
    )


def read_snapshot(spark: SparkSession, candidates: list[str]) -> DataFrame:
    """First existing snapshot among Parquet, CSV or JSON paths; error if none exists or it is empty."""
    from wattpanel.sources.store import path_exists

    for path in candidates:
        if not path_exists(spark, path):
            continue
        fmt = "parquet"
        if path.endswith(".csv") or "/csv" in path:
            fmt = "csv"
        elif path.endswith(".json") or "/json" in path:
            fmt = "json"
        reader = spark.read.format(fmt)
        if fmt == "csv":
            reader = reader.option("header", True)
        df = reader.load(path)
        if df.isEmpty():
            raise ValueError(f"snapshot {path} is empty")
        return df
    raise FileNotFoundError(f"no snapshot found among {candidates}")
