"""Keep a stored warehouse current from new deliveries alone.

The store remembers which pages and exports it has taken. A refresh reads only the others, merges their
records into the stored months that they belong to, and stages those months anew; all further months stay
as they are. What depends on the whole table, like standardised fuel costs, is worked out again from the
small staged tables. Everything becomes current together at the end, so a refresh that stops halfway can
simply run again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattpanel.functions.text import first_of_month
from wattpanel.operators.dedupe import keep_last
from wattpanel.plans import ingest, mart, stage
from wattpanel.plans.vintages import differs
from wattpanel.plans.warehouse import STORED_TABLES, Warehouse
from wattpanel.sources.store import TableStore, materialize

TAKEN = "meta/taken_deliveries"
BEST_FUEL = "stage/ops_best_fuel"


def _month(date: str | Column) -> Column:
    """The store's slice of a date: its month; rows without one share a slice."""
    return F.coalesce(F.date_format(date, "yyyy-MM"), F.lit("none"))


class IncrementalWarehouse:
    """A stored warehouse that new deliveries are merged into."""

    def __init__(self, store: TableStore):
        self.store = store

    def table(self, name: str) -> DataFrame | None:
        """A stored table by its layer's name."""
        return self.store.read(STORED_TABLES.get(name, name))

    def _untaken(self, rows: DataFrame, source: str, key: str) -> DataFrame:
        taken = self.store.read(TAKEN)
        if taken is None:
            return rows
        done = taken.where(F.col("source") == source).select(F.col("delivery").alias("_taken"))
        return rows.join(done, F.col(key).cast("string") == F.col("_taken"), "left_anti")

    def _merged(self, name: str, batch: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
        """Merge raw records into their months, the last delivery winning, and return those months whole."""
        month = _month(first_of_month("period"))
        batch = materialize(batch, "new-records")
        months = [r[0] for r in batch.select(month).distinct().collect()]
        stored = self.store.read(name, months)
        rows = materialize(keep_last(batch if stored is None else stored.unionByName(batch), keys, order), "merged-records")
        self.store.write_slices(rows, name, month, publish=False)
        return rows

    def _replaced(self, name: str, rows: DataFrame, slice_by: Column) -> DataFrame:
        """Replace the slices that `rows` has, and return the whole new table."""
        self.store.write_slices(rows, name, slice_by, publish=False)
        table = self.store.read_pending(name)
        return rows if table is None else table

    def refresh(self, landed: Warehouse) -> bool:
        """Take what has landed since the last refresh; False if there was nothing."""
        retail_pages = self._untaken(landed.retail_pages, "retail", "page_id")
        ops_pages = self._untaken(landed.ops_pages, "operations", "page_id")
        sheet = self._untaken(landed.facility_sheet, "facilities", "source_file")
        sources = {"retail": (retail_pages, "page_id"), "operations": (ops_pages, "page_id"), "facilities": (sheet, "source_file")}
        new = [df.select(F.lit(s).alias("source"), F.col(key).cast("string").alias("delivery")) for s, (df, key) in sources.items()]
        new = materialize(new[0].unionByName(new[1]).unionByName(new[2]).distinct(), "new-deliveries")
        if new.isEmpty():
            return False
        store, put = self.store, lambda name, df: self.store.write(df, STORED_TABLES.get(name, name), publish=False)
        put_months = lambda name, df: self._replaced(STORED_TABLES.get(name, name), df, _month("month_date"))

        raw_retail = self._merged("raw/retail_sales", ingest.raw_retail(retail_pages, landed.states, landed.months), ingest.RETAIL_KEY, ["fetched_at", "page_id", "record_pos"])
        raw_ops = self._merged("raw/power_ops", ingest.raw_ops(landed.ops_records, ops_pages), ingest.OPS_KEY, ["fetched_at", "page_id", "row_no"])
        lines = ingest.raw_facilities(ingest.latest_facility_lines(sheet), landed.clock)
        stored = store.read("raw/facilities")
        raw_facilities = put("raw/facilities", keep_last(lines if stored is None else stored.unionByName(lines, True), ["facility_id"], ingest.FACILITY_LINEAGE))

        touched = materialize(stage.stage_retail(raw_retail), "staged-retail")
        retail = put_months("stage_retail", touched)
        staged_ops = materialize(stage.stage_ops(raw_ops), "staged-ops")
        put_months("stage_ops_fuel", staged_ops)
        best = put_months(BEST_FUEL, stage.best_fuel_rows(staged_ops))
        controls = put("state_month_controls", stage.state_month_controls(best))
        facilities = put("stage_facilities_reported", stage.stage_facilities_reported(raw_facilities, None, landed.clock))
        exposure = put("state_exposure", stage.state_exposure(facilities, landed.clock))

        states = put("dim_state", mart.dim_state([retail, controls, exposure, facilities], self.table("dim_state")))
        months = put("dim_month", mart.dim_month([retail, controls], self.table("dim_month")))
        all_retail = store.read_pending("raw/retail_sales")
        sectors = put("dim_retail_sector", mart.dim_retail_sector(retail, raw_retail if all_retail is None else all_retail, self.table("dim_retail_sector")))
        fuels = put("dim_fuel", mart.dim_fuel(retail.sparkSession, self.table("dim_fuel")))
        prices = self._replaced(STORED_TABLES["fact_retail_price"], mart.fact_retail_price(touched, states, months, sectors), F.col("month_sk").cast("string"))
        exposed = put("fact_dc_state", mart.fact_dc_state(exposure, states))
        put("fact_ops_fuel", mart.fact_ops_fuel(controls, states, months, fuels))
        put("analysis_panel", mart.analysis_panel(states, months, sectors, prices, exposed, controls))
        store.write(new, TAKEN, mode="append", publish=False)
        store.publish()
        return True


def changed_rows(before: DataFrame, after: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Keys of rows that only one table has, or whose values differ."""
    old = before.select(*keys, *[F.col(v).alias(f"{v}_then") for v in values], F.lit(True).alias("_then"))
    new = after.select(*keys, *[F.col(v).alias(f"{v}_now") for v in values], F.lit(True).alias("_now"))
    changed = F.col("_then").isNull() | F.col("_now").isNull()
    for v in values:
        changed = changed | differs(f"{v}_then", f"{v}_now")
    return old.join(new, list(keys), "full_outer").where(changed).select(*keys)


def refreshed_panel(warehouse: IncrementalWarehouse, earlier: dict[str, DataFrame | None]) -> DataFrame:
    """The stored panel, and which of its inputs differ from those of an earlier state of the store.

    Against an empty store, everything is new."""
    def changed(name: str, flag: str, keys: list[str], values: list[str], rows: str = "true") -> DataFrame:
        now = warehouse.table(name).where(rows)
        before = now.limit(0) if earlier[name] is None else earlier[name].where(rows)
        return changed_rows(before, now, keys, values).select(*[k for k in keys if k != "fuel_group"]).distinct().withColumn(flag, F.lit(True))

    key = ["state_code", "month_date"]
    retail = changed("stage_retail", "retail_changed", key, ["customers", "price_cents_kwh", "revenue_musd", "sales_mkwh"], "sector_code = 'RES'")
    controls = changed(BEST_FUEL, "controls_changed", [*key, "fuel_group"], ["generation_mwh", "cost"])
    exposure = changed("state_exposure", "exposure_changed", key[:1], stage.EXPOSURE_COLUMNS[1:])
    panel = warehouse.table("analysis_panel").join(retail, key, "left").join(controls, key, "left").join(exposure, "state_code", "left")
    return panel.fillna(False, ["retail_changed", "controls_changed", "exposure_changed"])
