"""Quality jobs: warehouse gates, constraint re-checks, panel coverage and idempotence."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattpanel.operators import quality as Q
from wattpanel.plans.warehouse import AUDIT_COLUMNS, SHARES, STORED_TABLES, Warehouse
from wattpanel.sources.store import RunFolder, TableStore, materialize, store_root


def _w(spark: SparkSession, landing: str) -> Warehouse:
    return Warehouse(spark, landing)


def rowcount_gate(spark: SparkSession, landing: str) -> DataFrame:
    """Warehouse table sizes against inclusive bounds."""
    return _w(spark, landing).rowcount_gates()


def unique_key_gate(spark: SparkSession, landing: str) -> DataFrame:
    """Duplicated key groups per warehouse table."""
    return _w(spark, landing).unique_key_gates()


def null_rate_gate(spark: SparkSession, landing: str) -> DataFrame:
    """NULL shares of fact and panel columns against their limits."""
    return _w(spark, landing).null_rate_gates()


def nonnegative_gate(spark: SparkSession, landing: str) -> DataFrame:
    """Negative values in measures that must not be negative."""
    return _w(spark, landing).nonnegative_gates()


def share_range_check(spark: SparkSession, landing: str) -> DataFrame:
    """NULL percentage and out-of-range count of each fuel share."""
    c = _w(spark, landing).controls
    agg = c.agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(F.col(s).isNull()).alias(f"_null_{s}") for s in SHARES],
        *[F.count_if(~F.col(s).between(0.0, 1.0)).alias(f"_out_{s}") for s in SHARES],
    )
    rows = [
        F.struct(
            F.lit(s).alias("share"),
            F.coalesce(F.try_divide(F.col(f"_null_{s}") * 100.0, F.nullif(F.col("_n"), F.lit(0))), F.lit(0.0)).alias("pct_null"),
            F.col(f"_out_{s}").cast("long").alias("n_out_of_range"),
            (F.col(f"_out_{s}") == 0).alias("passed"),
        )
        for s in SHARES
    ]
    return agg.select(F.explode(F.array(*rows)).alias("_r")).select("_r.*")


def constraint_rows(w: Warehouse, runs: DataFrame | None = None) -> DataFrame:
    """Declared constraints re-checked as counts of violating rows."""
    fac = w.facilities
    ops = w.stage_ops
    checks = [
        ("not_null stage_ops_fuel.ops_sector_id", ops.where(F.col("ops_sector_id").isNull())),
        ("not_null stage_ops_fuel.fuel_code", ops.where(F.col("fuel_code").isNull())),
        ("allowed stage_facilities.mw_source", fac.where(~F.coalesce(F.col("mw_source").isin("reported", "imputed"), F.lit(False)))),
        ("nonnegative stage_facilities.mw_final", fac.where(F.col("mw_final") < 0)),
        ("fk fact_retail_price.state", w.fact_retail_price.join(w.dim_state, "state_sk", "left_anti")),
        ("fk fact_retail_price.month", w.fact_retail_price.join(w.dim_month, "month_sk", "left_anti")),
        ("fk fact_retail_price.sector", w.fact_retail_price.join(w.dim_retail_sector, "sector_sk", "left_anti")),
        ("fk fact_ops_fuel.fuel", w.fact_ops_fuel.join(w.dim_fuel, "fuel_sk", "left_anti")),
    ]
    parts = [df.agg(F.count(F.lit(1)).alias("value")).select(F.lit(name).alias("check"), "value") for name, df in checks]
    if runs is not None:
        parts.append(
            runs.agg(F.greatest(F.count_if(F.col("is_current")) - 1, F.lit(0)).alias("value")).select(
                F.lit("current_runs imputation_run").alias("check"), "value"
            )
        )
    else:
        parts.append(w.spark.range(1).select(F.lit("current_runs imputation_run").alias("check"), F.lit(0).cast("long").alias("value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("check", F.col("value").cast("long"), (F.col("value") == 0).alias("passed"))


def constraint_check(spark: SparkSession, landing: str) -> DataFrame:
    """Store constraints (not-null, allowed values, foreign keys, one current run)."""
    return constraint_rows(_w(spark, landing))


def panel_coverage(spark: SparkSession, landing: str) -> DataFrame:
    """How much of the state-by-month grid the panel covers."""
    w = _w(spark, landing)
    p = w.panel.agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("state_code").alias("n_states"),
        F.count_distinct("month_date").alias("n_months"),
    )
    s = w.dim_state.agg(F.count(F.lit(1)).alias("_s"))
    m = w.dim_month.agg(F.count(F.lit(1)).alias("_m"))
    n_states, n_months = s.first()[0], m.first()[0]
    expected = F.lit(n_states * n_months).cast("long")
    return p.select(
        F.col("n_rows").cast("long"), F.col("n_states").cast("long"), F.col("n_months").cast("long"),
        expected.alias("expected"),
        F.try_divide(F.col("n_rows") * 100.0, F.nullif(expected, F.lit(0))).alias("coverage_pct"),
    )


def panel_domain_check(spark: SparkSession, landing: str) -> DataFrame:
    """State codes, months and prices of the panel within their domains."""
    panel = _w(spark, landing).panel
    agg = panel.agg(
        F.count_if(~F.coalesce(F.col("state_code").rlike(r"^[A-Z]{2}\z"), F.lit(False))).alias("bad_state"),
        F.count_if(F.try_to_date(F.concat(F.col("ym"), F.lit("-01")), "yyyy-MM-dd").isNull()).alias("bad_month"),
        F.count_if(F.col("res_price_cents_kwh") <= 0).alias("nonpositive_price"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("state_code").alias("n_states"),
        F.count_distinct("month_date").alias("n_months"),
    )
    return agg.select(
        F.col("bad_state").cast("long"), F.col("bad_month").cast("long"), F.col("nonpositive_price").cast("long"),
        F.col("n_rows").cast("long"), F.lit(len(panel.columns)).cast("int").alias("n_cols"),
        F.col("n_states").cast("long"), F.col("n_months").cast("long"),
        ((F.col("bad_state") + F.col("bad_month") + F.col("nonpositive_price")) == 0).alias("passed"),
    )


def quality_suite(spark: SparkSession, landing: str) -> DataFrame:
    """All gates in one summary, written under a run folder; raises when any gate fails."""
    gates = materialize(_w(spark, landing).quality_suite(), "gates")
    run = RunFolder(spark)
    run.report(gates, "quality_suite")
    Q.raise_on_failure(gates)
    return gates


def upsert_idempotence(spark: SparkSession, landing: str) -> DataFrame:
    """Load the stage and mart layers twice into a fresh store and compare every table
    (all columns but audit timestamps) between the two runs."""
    root = f"{store_root(spark).rstrip('/')}/idempotence-{uuid.uuid4().hex[:10]}"
    store = TableStore(spark, root)
    firsts = {}
    for attempt in (1, 2):
        Warehouse(spark, landing, store=store).refresh(RunFolder(spark, root), gate=False)
        current = {name: store.read(path) for name, path in STORED_TABLES.items()}
        if attempt == 1:
            firsts = current
    rows = []
    for name, path in STORED_TABLES.items():
        a, b = firsts[name], store.read(path)
        cols = [c for c in a.columns if c not in AUDIT_COLUMNS]
        a, b = a.select(*cols), b.select(*cols)
        n1, n2 = a.count(), b.count()
        changed = a.exceptAll(b).count() + b.exceptAll(a).count()
        rows.append((name, n1, n2, changed, changed == 0))
    return spark.createDataFrame(rows, "table_name string, rows_first bigint, rows_second bigint, n_changed bigint, passed boolean")
