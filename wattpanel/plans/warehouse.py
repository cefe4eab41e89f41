"""The warehouse as one lazily built graph of DataFrames over a landing folder.

`Warehouse` exposes every layer as a property: nothing runs until an action, and
Catalyst sees each query from the landed Parquet scans to its result, so projections
and filters reach the scans. `refresh()` writes raw, stage and mart versions, gates
them, and only then publishes them together; a failed gate keeps the prior tables.
"""

from __future__ import annotations

from datetime import datetime, timezone
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattpanel.operators import quality as Q
from wattpanel.plans import impute, ingest, mart, stage
from wattpanel.sources.landing import read_landed
from wattpanel.sources.store import RunFolder, TableStore, materialize

# Stored table of each warehouse layer, by the name used in reports.
STORED_TABLES = {
    "stage_retail": "stage/retail_state_month_sector",
    "stage_ops_fuel": "stage/ops_state_month_fuel",
    "state_month_controls": "stage/ops_state_month_controls",
    "stage_facilities_reported": "stage/data_centers_operating",
    "state_exposure": "stage/dc_state_exposure",
    "dim_state": "mart/dim_state",
    "dim_month": "mart/dim_month",
    "dim_retail_sector": "mart/dim_retail_sector",
    "dim_fuel": "mart/dim_fuel",
    "fact_retail_price": "mart/fact_retail_price",
    "fact_dc_state": "mart/fact_dc_state",
    "fact_ops_fuel": "mart/fact_ops_fuel",
    "analysis_panel": "mart/mv_analysis_state_month",
}
AUDIT_COLUMNS = {"updated_at", "ingested_at"}

# Gate bounds. The state bound follows the data's state count, not a fixed 51 states.
ROWCOUNT_BOUNDS = {
    "dim_state": (1, 60),
    "dim_month": (12, 120),
    "dim_retail_sector": (3, 10),
    "dim_fuel": (4, 20),
    "fact_retail_price": (500, None),
    "fact_dc_state": (1, 100),
    "state_month_controls": (500, None),
    "analysis_panel": (200, None),
}
NULL_LIMITS = {
    "fact_retail_price": {"price_cents_kwh": 0.20, "sales_mkwh": 0.20},
    "analysis_panel": {
        "res_price_cents_kwh": 0.05,
        "generation_mwh_total": 0.10,
        "dc_mw_per_res_mkwh": 0.25,
        "fuel_cost_proxy": 0.25,
        "share_coal": 0.25,
        "share_gas": 0.25,
        "share_renew": 0.25,
    },
}
NONNEGATIVE = {
    "fact_retail_price": ["customers", "price_cents_kwh", "revenue_musd", "sales_mkwh"],
    "fact_dc_state": ["dc_count", "total_mw", "total_sqft"],
}
SHARES = ["share_coal", "share_gas", "share_nuclear", "share_renew"]


class Warehouse:
    """Every warehouse layer over one landing folder.

    With `store=None` each staged table starts empty (a clean rebuild). With a
    `TableStore`, merges apply to the stored tables and `refresh()` writes new versions.
    """

    def __init__(
        self,
        spark: SparkSession,
        landing: str,
        store: TableStore | None = None,
        states: list[str] | None = None,
        months: tuple[str, str] = ingest.DEFAULT_MONTHS,
        clock: datetime | None = None,
        runs: DataFrame | None = None,
        results: DataFrame | None = None,
    ):
        self.spark = spark
        self.landing = landing
        self.store = store
        self.states = states
        self.months = months
        self.clock_value = clock or datetime.now(timezone.utc).replace(microsecond=0)
        self.runs = runs
        self.results = results

    # ------------------------------------------------------------ helpers
    @property
    def clock(self) -> Column:
        return F.lit(self.clock_value).cast("timestamp")

    def _stored(self, name: str) -> DataFrame | None:
        return self.store.read(name) if self.store is not None else None

    def _cut(self, df: DataFrame) -> DataFrame:
        """Materialise a layer once (Parquet in the shared checkpoint folder): later steps
        read it instead of re-running its plan, and the lineage stays short. Used for the
        layers that several later steps read or that are expensive to rebuild; layers
        read once stay lazy so Catalyst plans them together with their consumer."""
        return materialize(df, "warehouse")

    # ------------------------------------------------------------ landed sources
    @cached_property
    def facility_sheet(self) -> DataFrame:
        return read_landed(self.spark, self.landing, "facility_sheet")

    @cached_property
    def retail_pages(self) -> DataFrame:
        return read_landed(self.spark, self.landing, "retail_pages")

    @cached_property
    def ops_pages(self) -> DataFrame:
        return read_landed(self.spark, self.landing, "ops_pages")

    @cached_property
    def ops_records(self) -> DataFrame:
        return read_landed(self.spark, self.landing, "ops_records")

    def as_known_on(self, moment: datetime) -> Warehouse:
        """The warehouse over what had been fetched or exported before a moment (UTC).

        Exports carry their date in the file name."""
        past = Warehouse(self.spark, self.landing, states=self.states, months=self.months, clock=self.clock_value)
        fetched = F.col("fetched_at") < F.lit(moment).cast("timestamp")
        exported = F.regexp_extract("source_file", r"(\d{4}-\d{2}-\d{2})", 1)
        past.__dict__.update(
            retail_pages=self.retail_pages.where(fetched), ops_pages=self.ops_pages.where(fetched), ops_records=self.ops_records,
            facility_sheet=self.facility_sheet.where((exported != "") & (exported < F.lit(f"{moment:%Y-%m-%d}"))),
        )
        return past

    # ------------------------------------------------------------ raw
    @cached_property
    def facility_lines(self) -> DataFrame:
        return ingest.latest_facility_lines(self.facility_sheet)

    @cached_property
    def raw_facilities(self) -> DataFrame:
        return ingest.raw_facilities(self.facility_lines, self.clock)

    @cached_property
    def raw_retail(self) -> DataFrame:
        return self._cut(ingest.raw_retail(self.retail_pages, self.states, self.months))

    @cached_property
    def raw_ops(self) -> DataFrame:
        return ingest.raw_ops(self.ops_records, self.ops_pages)

    # ------------------------------------------------------------ stage
    @cached_property
    def stage_retail(self) -> DataFrame:
        return self._cut(stage.stage_retail(self.raw_retail, self._stored("stage/retail_state_month_sector")))

    @cached_property
    def stage_ops(self) -> DataFrame:
        stored = self._stored("stage/ops_state_month_fuel")
        return self._cut(stage.stage_ops_from_delivered(self.ops_records, self.ops_pages, stored))

    @cached_property
    def best_fuel(self) -> DataFrame:
        return stage.best_fuel_rows(self.stage_ops)

    @cached_property
    def generation_mix(self) -> DataFrame:
        return self._cut(stage.generation_mix(self.best_fuel))

    @cached_property
    def controls(self) -> DataFrame:
        return self._cut(stage.state_month_controls(self.best_fuel, self._stored("stage/ops_state_month_controls")))

    @cached_property
    def facilities_reported(self) -> DataFrame:
        return stage.stage_facilities_reported(self.raw_facilities, self._stored("stage/data_centers_operating"), self.clock)

    @cached_property
    def facilities(self) -> DataFrame:
        """The facility stage after the reported merge and, when a current imputation run
        exists, the imputed merge."""
        if self.runs is None or self.results is None:
            return self.facilities_reported
        return self._cut(
            impute.stage_facilities_imputed(self.raw_facilities, self.facilities_reported, self.runs, self.results, self.clock)
        )

    @cached_property
    def exposure(self) -> DataFrame:
        return self._cut(stage.state_exposure(self.facilities, self.clock))

    # ------------------------------------------------------------ mart
    @cached_property
    def dim_state(self) -> DataFrame:
        return self._cut(mart.dim_state(
            [self.stage_retail, self.controls, self.exposure, self.facilities], self._stored("mart/dim_state")
        ))

    @cached_property
    def dim_month(self) -> DataFrame:
        return self._cut(mart.dim_month([self.stage_retail, self.controls], self._stored("mart/dim_month")))

    @cached_property
    def dim_retail_sector(self) -> DataFrame:
        return self._cut(mart.dim_retail_sector(self.stage_retail, self.raw_retail, self._stored("mart/dim_retail_sector")))

    @cached_property
    def dim_fuel(self) -> DataFrame:
        return mart.dim_fuel(self.spark, self._stored("mart/dim_fuel"))

    @cached_property
    def fact_retail_price(self) -> DataFrame:
        return self._cut(mart.fact_retail_price(
            self.stage_retail, self.dim_state, self.dim_month, self.dim_retail_sector,
            self._stored("mart/fact_retail_price"),
        ))

    @cached_property
    def fact_dc_state(self) -> DataFrame:
        return mart.fact_dc_state(self.exposure, self.dim_state, self._stored("mart/fact_dc_state"))

    @cached_property
    def fact_ops_fuel(self) -> DataFrame:
        return mart.fact_ops_fuel(
            self.controls, self.dim_state, self.dim_month, self.dim_fuel, self._stored("mart/fact_ops_fuel")
        )

    @cached_property
    def panel(self) -> DataFrame:
        return mart.analysis_panel(
            self.dim_state, self.dim_month, self.dim_retail_sector, self.fact_retail_price,
            self.fact_dc_state, self.controls,
        )

    # ------------------------------------------------------------ natural-key views
    def retail_fact_by_code(self) -> DataFrame:
        return mart.with_natural_keys(
            self.fact_retail_price,
            {
                "state_sk": (self.dim_state, "state_code"),
                "month_sk": (self.dim_month, "month_date"),
                "sector_sk": (self.dim_retail_sector, "sector_code"),
            },
        )

    def dc_fact_by_code(self) -> DataFrame:
        return mart.with_natural_keys(self.fact_dc_state, {"state_sk": (self.dim_state, "state_code")})

    def ops_fact_by_code(self) -> DataFrame:
        return mart.with_natural_keys(
            self.fact_ops_fuel,
            {
                "state_sk": (self.dim_state, "state_code"),
                "month_sk": (self.dim_month, "month_date"),
                "fuel_sk": (self.dim_fuel, "fuel_code"),
            },
        )

    # ------------------------------------------------------------ gates
    def gate_subjects(self) -> dict[str, DataFrame]:
        return {
            "dim_state": self.dim_state,
            "dim_month": self.dim_month,
            "dim_retail_sector": self.dim_retail_sector,
            "dim_fuel": self.dim_fuel,
            "fact_retail_price": self.fact_retail_price,
            "fact_dc_state": self.fact_dc_state,
            "state_month_controls": self.controls,
            "analysis_panel": self.panel,
            "stage_ops_fuel": self.stage_ops,
        }

    def rowcount_gates(self, include_states: bool = False) -> DataFrame:
        subjects = self.gate_subjects()
        names = [n for n in ROWCOUNT_BOUNDS if include_states or n != "dim_state"]
        return Q.union_gates([Q.rowcount_gate(subjects[n], n, *ROWCOUNT_BOUNDS[n]) for n in names])

    def unique_key_gates(self) -> DataFrame:
        s = self.gate_subjects()
        return Q.union_gates([
            Q.unique_key_gate(s["dim_state"], "dim_state", ["state_code"]),
            Q.unique_key_gate(s["dim_month"], "dim_month", ["month_date"]),
            Q.unique_key_gate(s["dim_retail_sector"], "dim_retail_sector", ["sector_code"]),
            Q.unique_key_gate(s["fact_retail_price"], "fact_retail_price", ["state_sk", "month_sk", "sector_sk"]),
            Q.unique_key_gate(s["fact_dc_state"], "fact_dc_state", ["state_sk"]),
            Q.unique_key_gate(s["analysis_panel"], "analysis_panel", ["state_code", "month_date"]),
            Q.unique_key_gate(s["stage_ops_fuel"], "stage_ops_fuel", stage.OPS_STAGE_KEY),
        ])

    def null_rate_gates(self) -> DataFrame:
        s = self.gate_subjects()
        return Q.union_gates([Q.null_rate_gates(s[t], t, limits) for t, limits in NULL_LIMITS.items()])

    def nonnegative_gates(self) -> DataFrame:
        s = self.gate_subjects()
        return Q.union_gates([Q.nonnegative_gates(s[t], t, cols) for t, cols in NONNEGATIVE.items()])

    def share_gates(self) -> DataFrame:
        return Q.range_gates(self.controls, "state_month_controls", SHARES, 0.0, 1.0)

    def quality_suite(self) -> DataFrame:
        """All dimension, fact, controls and panel gates in one summary table."""
        return Q.union_gates([
            self.rowcount_gates(include_states=True),
            self.unique_key_gates(),
            self.null_rate_gates(),
            self.nonnegative_gates(),
            self.share_gates(),
        ])

    # ------------------------------------------------------------ refresh
    def _put(self, name: str, df: DataFrame, mode: str = "overwrite") -> DataFrame:
        """Write a new, unpublished version of a stored table and read it back."""
        if self.store is None:
            raise ValueError("refresh needs a TableStore")
        return self.store.write(df, name, mode=mode, publish=False)

    def load_sources(self) -> dict[str, DataFrame]:
        """The first part of a refresh, by layer: raw ingests, retail and operations stages, and controls.

        None of them needs imputed capacities, so they can be loaded while an imputation still runs."""
        Q.check_required_columns(ingest.snake_case_columns(self.facility_sheet).columns, ingest.FACILITY_REQUIRED, "facility_sheet")
        Q.check_required_columns(self.ops_records.columns, ingest.OPS_REQUIRED, "ops_records")
        raw_fac = self._put("raw/facilities", self.raw_facilities, "truncate")
        raw_ret = self._put("raw/retail_sales", self.raw_retail, "truncate")
        raw_ops = self._put("raw/power_ops", self.raw_ops, "truncate")
        retail = self._put("stage/retail_state_month_sector", stage.stage_retail(raw_ret, self._stored("stage/retail_state_month_sector")))
        ops = self._put("stage/ops_state_month_fuel", stage.stage_ops(raw_ops, self._stored("stage/ops_state_month_fuel")))
        controls = self._put(
            "stage/ops_state_month_controls",
            stage.state_month_controls(stage.best_fuel_rows(ops), self._stored("stage/ops_state_month_controls")),
        )
        return {
            "raw_facilities": raw_fac, "raw_retail": raw_ret, "raw_ops": raw_ops,
            "stage_retail": retail, "stage_ops": ops, "controls": controls,
        }

    def refresh(self, run: RunFolder | None = None, gate: bool = True, loaded: dict[str, DataFrame] | None = None) -> DataFrame:
        """Run the whole warehouse into the store: raw ingests, retail and operations stages,
        controls (all these unless `loaded` has them from `load_sources`), facility stage,
        exposure, dimensions, facts, panel, gates.

        Every table is written as a new, unpublished version and later steps read those
        versions back (which also cuts the lineage). The gate summary is written to the
        run folder; a failing gate raises before anything is published, so the prior
        tables stay current. A rerun after a stop recomputes from the landed sources and
        the still-current tables, giving the same result."""
        if self.store is None:
            raise ValueError("refresh needs a TableStore")
        store, put = self.store, self._put
        run = run or RunFolder(self.spark, store.root)
        loaded = loaded or self.load_sources()
        raw_fac, raw_ret = loaded["raw_facilities"], loaded["raw_retail"]
        retail, controls = loaded["stage_retail"], loaded["controls"]
        staged = Warehouse(
            self.spark, self.landing, store=None, states=self.states, months=self.months,
            clock=self.clock_value, runs=self.runs, results=self.results,
        )
        reported = put(
            "stage/data_centers_operating",
            stage.stage_facilities_reported(raw_fac, self._stored("stage/data_centers_operating"), self.clock),
        )
        facilities = reported
        runs = store.read(impute.RUNS_TABLE) if self.runs is None else self.runs
        results = store.read(impute.RESULTS_TABLE) if self.results is None else self.results
        if runs is not None and results is not None:
            facilities = put(
                "stage/data_centers_operating",
                impute.stage_facilities_imputed(raw_fac, reported, runs, results, self.clock),
            )
        exposure = put("stage/dc_state_exposure", stage.state_exposure(facilities, self.clock))
        states = put("mart/dim_state", mart.dim_state([retail, controls, exposure, facilities], self._stored("mart/dim_state")))
        months = put("mart/dim_month", mart.dim_month([retail, controls], self._stored("mart/dim_month")))
        sectors = put("mart/dim_retail_sector", mart.dim_retail_sector(retail, raw_ret, self._stored("mart/dim_retail_sector")))
        fuels = put("mart/dim_fuel", mart.dim_fuel(self.spark, self._stored("mart/dim_fuel")))
        f_retail = put("mart/fact_retail_price", mart.fact_retail_price(retail, states, months, sectors, self._stored("mart/fact_retail_price")))
        f_dc = put("mart/fact_dc_state", mart.fact_dc_state(exposure, states, self._stored("mart/fact_dc_state")))
        f_ops = put("mart/fact_ops_fuel", mart.fact_ops_fuel(controls, states, months, fuels, self._stored("mart/fact_ops_fuel")))
        panel = put("mart/mv_analysis_state_month", mart.analysis_panel(states, months, sectors, f_retail, f_dc, controls))

        staged.__dict__.update(
            **loaded, facilities_reported=reported, facilities=facilities, exposure=exposure,
            dim_state=states, dim_month=months, dim_retail_sector=sectors, dim_fuel=fuels,
            fact_retail_price=f_retail, fact_dc_state=f_dc, fact_ops_fuel=f_ops, panel=panel,
        )
        gates = staged.quality_suite()
        run.report(gates, "quality_suite")
        if gate:
            Q.raise_on_failure(gates)
        store.publish()
        run.snapshot(panel, "analysis_panel")
        return panel
