"""Imputation over a series of exports, on invented facilities whose capacity follows their floor area."""

import pytest

from wattpanel.plans import impute as M

EXPORTS = ["export_2025-01-01.csv", "export_2025-02-01.csv", "export_2025-03-01.csv"]
CANDIDATES = [M.Candidate("trees", True, 3, 3, 0.5)]
TEXT = [c for c in ("name", "address", "city", "zip", "county", "lat", "long", "purpose", "power_source", "cooling_type",
                    "cooling_source", "dedicated_power_plant", "property_size_acres", "number_of_generators", "number_of_buildings",
                    "sizerank", "sizerank_numeric", "status_detail")]


def sheet(spark, exports):
    rows = []
    for e, name in enumerate(exports):
        for i in range(60):
            # Every third facility reports from the second export on only; every tenth never does.
            mw = None if i % 10 == 9 or (i % 3 == 0 and e == 0) else str(10 * (i % 6 + 1))
            rows.append((f" DC-{i}" if e else f"dc-{i}", "VA", "Operating", mw, str(1000 * (i % 6 + 1)), name, i))
    df = spark.createDataFrame(rows, "facility_id string, state string, status string, mw_high string, facility_size_sq_ft string, source_file string, line_no int")
    return df.selectExpr("*", *[f"cast(null as string) {c}" for c in TEXT])


def test_too_few_known_capacities_leave_the_median(spark):
    from wattpanel.plans.ingest import latest_facility_lines, raw_facilities

    few = latest_facility_lines(sheet(spark, EXPORTS[:1]).where("facility_id in ('dc-1', 'dc-3', 'dc-9')"))
    run = M.impute_facility_mw(few, raw_facilities(few), CANDIDATES)
    assert run.algorithm is None and {r.facility_id: r.mw_final for r in run.output.collect()} == {"dc-3": 20.0, "dc-9": 20.0}


def test_facilities_are_read_once(spark):
    from wattpanel.plans.ingest import latest_facility_lines, raw_facilities

    few = latest_facility_lines(sheet(spark, EXPORTS[:1]).where("facility_id in ('dc-1', 'dc-3', 'dc-9')"))
    raw, read = raw_facilities(few), spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    assert M.impute_facility_mw(few, raw.mapInArrow(count, raw.schema), CANDIDATES).output.count() == 2
    assert read.value == 3
