"""Revisit resolution on made-up archive records."""

from datetime import datetime, timedelta

from wattpanel.llm.revisits import resolve_revisits

DAY = datetime(2025, 3, 1, 12)
SCHEMA = "record_id long, url string, fetched_at timestamp, kind string, status int, headers map<string,string>, period string"


def test_outcomes_and_headers(spark):
    def row(k, hours, kind, url="http://www.A.com/x?b=1&a=2#f", **headers):
        return (k, url, None if hours is None else DAY + timedelta(hours=hours), kind, 200 if kind == "response" else 304, {h.replace("_", "-"): v for h, v in headers.items()}, "x")

    rows = [
        row(1, 0, "response", etag='"a"', content_length="9", date="old", server="s"),
        row(2, 1, "revisit", "https://a.com/x?a=2&b=1&utm_source=f", etag='W/"a"', content_length="0", date="new"),
        row(3, 50, "revisit", etag='"a"'),
        row(4, 60, "response", etag='"b"', last_modified="m"),
        row(5, 60, "revisit", etag='"b"'),  # the response of the same moment isn't earlier
        row(6, 61, "revisit", last_modified="m"),
        row(7, 90, "revisit"),
        row(8, -1, "revisit", etag='"a"'),
        row(9, 2, "revisit", None), row(10, None, "revisit"),
    ]
    got = {r.record_id: r for r in resolve_revisits(spark.createDataFrame(rows, SCHEMA)).collect()}
    want = {2: ("resolved", 1), 3: ("resolved", 1), 5: ("mismatch", None), 6: ("resolved", 4), 7: ("unverified", None),
            8: ("missing", None), 9: ("missing", None), 10: ("missing", None)}
    assert {k: (r.outcome, r.source_id) for k, r in got.items()} == want
    assert got[2].headers == {"etag": 'W/"a"', "content-length": "9", "date": "new", "server": "s"} and got[7].headers is None


def test_no_rows(spark):
    assert resolve_revisits(spark.createDataFrame([], SCHEMA)).count() == 0
