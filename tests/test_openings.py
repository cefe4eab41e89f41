"""Openings of data centers and the capacity running in each month."""

from datetime import date, datetime

from wattpanel.plans.openings import facility_starts, open_capacity, running_facilities


def test_capacity_counts_from_the_month_of_the_last_noted_start(spark):
    sheet = spark.createDataFrame([
        ("a", "Operating", "VA", "10", "e1", 1), (" A", "operating ", "va ", "40", "e2", 1),  # one facility, 40 MW
        ("b", "Operating", "VA", "5", "e1", 2), ("c", "Operating", "VA", "7", "e1", 3),
        ("d", "Operating", "VA", "9", "e1", 4), ("d", "Suspended", "VA", "9", "e2", 4),
        ("e", "Operating", "VA", "TBD", "e1", 5), ("f", "Operating", "Texas", "3", "e1", 6),
    ], "facility_id string, status string, state string, mw_high string, source_file string, line_no int")
    noted = datetime(2024, 1, 1), datetime(2024, 2, 1)
    milestones = spark.createDataFrame([
        (1, "a", "Operating", date(2023, 1, 9), noted[0]), (2, "A ", " operating", date(2023, 2, 20), noted[1]),
        (3, "b", "Operating", date(2020, 5, 5), noted[0]), (4, "b", "Operating", None, noted[1]),
        (5, "c", "Proposed", date(2020, 5, 5), noted[0]), (6, "d", "Operating", date(2020, 5, 5), noted[0]),
    ], "milestone_id long, facility_id string, status string, status_date date, recorded_at timestamp")
    panel = spark.createDataFrame([
        ("VA", date(2023, 1, 1), 10.0), ("VA", date(2023, 2, 1), 90.0), ("VA", date(2023, 3, 1), 0.0), ("TX", date(2023, 1, 1), None),
    ], "state_code string, month_date date, res_sales_mkwh double")
    rows = open_capacity(panel, running_facilities(sheet), facility_starts(milestones)).collect()
    assert {(r[0], r[1].month): tuple(r)[2:] for r in rows} == {
        ("VA", 1): (1, 5.0, 0.5, 1), ("VA", 2): (2, 45.0, 0.5, 1), ("VA", 3): (2, 45.0, None, 1), ("TX", 1): (0, 0.0, None, 0)}
