"""Record ranges that no page delivered, on invented request logs, and pages with malformed numbers."""

import datetime as dt

from wattpanel.plans.audit import missing_page_ranges
from wattpanel.plans.ingest import good_pages

RETAIL = "page_id long, request_id long, offset int, length int, http_status int, body string, fetched_at timestamp"
OPS = "page_id long, request_id long, offset int, length int, http_status int, rows_returned int, total long"
NOW = dt.datetime(2025, 7, 1)


def body(n, total):
    return f'{{"response": {{"total": {total}, "data": [{", ".join(["{}"] * n)}]}}}}'


def test_gaps_overlaps_and_retries(spark):
    ops = [
        (1, 1, 0, 10, 200, 10, 30), (2, 1, 10, 10, 500, 0, None), (3, 1, 20, 10, 200, 10, 30),  # a lost middle page
        (4, 2, 0, 10, 200, 10, 25), (5, 2, 10, 10, 503, 0, None), (6, 2, 10, 10, 200, 10, 25), (7, 2, 15, 10, 200, 4, 25),  # a retry and an overlap
        (8, 3, 0, 10, 500, 0, None), (9, 4, 0, 10, 200, 10, 10), (9, 4, 0, 10, 200, 10, 10),  # never answered; complete
        (10, 5, 5, 10, 200, 99, 40), (11, 5, 20, 10, 200, 0, 40), (12, 6, 0, 10, 200, 0, 0),  # too many and no records; nothing to deliver
    ]
    retail = [
        (1, 1, 0, 2, 200, body(2, '"5"'), NOW), (2, 1, 2, 2, 200, '{"response": {"total": 5, "data": [', NOW), (3, 1, 4, 2, 200, body(1, 5), NOW),
        (4, 2, 0, 5, 200, body(5, '"many"'), NOW), (5, 3, 0, 5, 200, body(7, 5), NOW),
    ]
    got = missing_page_ranges(spark.createDataFrame(retail, RETAIL), spark.createDataFrame(ops, OPS)).collect()
    assert sorted(map(tuple, got), key=str) == sorted([
        ("operations", 1, 10, 20), ("operations", 2, 20, 25), ("operations", 3, 0, None), ("operations", 5, 0, 5), ("operations", 5, 15, 40),
        ("retail", 1, 2, 4), ("retail", 2, 0, None)], key=str)


def test_a_body_with_malformed_numbers_does_not_parse(spark):
    rows = [(k, 1, 0, 5, 200, f'{{"response": {{"data": [{{"price": {n}}}]}}}}', NOW) for k, n in enumerate(["1.50", "01", "1.2.3", '"01"'])]
    assert [r.page_id for r in good_pages(spark.createDataFrame(rows, RETAIL)).where("_data is not null").orderBy("page_id").collect()] == [0, 3]
