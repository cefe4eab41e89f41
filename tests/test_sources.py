"""CSV export reading, snapshot lookup and the versioned table store."""

import datetime as dt

import os
import tempfile

import pytest

from wattpanel.plans import ingest
from wattpanel.sources.landing import read_csv_export, read_snapshot
from wattpanel.sources.store import RunFolder, TableStore, drop_layer, materialize


def test_csv_export_keeps_quoted_line_breaks(spark):
    folder = tempfile.mkdtemp(prefix="csv-export-")
    path = os.path.join(folder, "export.csv")
    # Invented export rows: a note spanning two lines and an embedded quote.
    with open(path, "w", encoding="utf-8") as f:
        f.write('Facility ID,State,MW High,Other Info\n')
        f.write('dc-1,VA,"1,200","first line\nsecond ""quoted"" line"\n')
        f.write('dc-2, tx ,N/A,\n')
    df = ingest.snake_case_columns(read_csv_export(spark, path))
    assert df.columns == ["facility_id", "state", "mw_high", "other_info"]
    rows = {r.facility_id: r for r in df.collect()}
    assert rows["dc-1"].other_info == 'first line\nsecond "quoted" line'
    assert rows["dc-1"].mw_high == "1,200" and rows["dc-2"].state == " tx "


def test_snapshot_lookup_takes_first_existing(spark):
    run = RunFolder(spark, tempfile.mkdtemp(prefix="runs-"), run_id="r1")
    path = run.snapshot(spark.createDataFrame([(1,)], "x int"), "retail")
    got = read_snapshot(spark, [os.path.join(run.path, "missing"), path])
    assert [r.x for r in got.collect()] == [1]
    with pytest.raises(FileNotFoundError):
        read_snapshot(spark, [os.path.join(run.path, "missing")])


def test_store_versions_truncate_and_deferred_publish(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    first = spark.createDataFrame([("a", 1)], "k string, v int")
    store.write(first, "raw/t", mode="truncate")
    empty = spark.createDataFrame([], "k string, v int")
    kept = store.write(empty, "raw/t", mode="truncate")
    assert [tuple(r) for r in kept.collect()] == [("a", 1)]
    store.write(spark.createDataFrame([("b", 2)], "k string, v int"), "raw/t", publish=False)
    assert [tuple(r) for r in store.read("raw/t").collect()] == [("a", 1)]
    assert store.publish() == ["raw/t"]
    assert [tuple(r) for r in store.read("raw/t").collect()] == [("b", 2)]
    store.write(first, "raw/t", mode="append")
    assert sorted(tuple(r) for r in store.read("raw/t").collect()) == [("a", 1), ("b", 2)]
    store.write(empty, "raw/t", mode="overwrite")
    assert store.read("raw/t").count() == 0


def test_retail_pages_reconciled_and_rejected(spark):
    """The pages, some of them cut off or failed, are made up for the test."""
    from wattpanel.plans import audit

    def page(k, request, offset, status, body):
        return (k, request, offset, status, dt.datetime(2025, 7, 1), body)

    record = '{"period": "2024-01", "stateid": "VA", "sectorid": "RES", "price": 10.0}'
    other = record.replace("VA", "TX")
    rows = [
        page(1, 1, 0, 200, f'{{"response": {{"total": 3, "data": [{record}, {other}]}}}}'),
        page(2, 1, 2, 500, '{"error": "x"}'),
        page(3, 1, 2, 200, f'{{"response": {{"total": "3", "data": [{other}]}}}}'),
        page(3, 1, 2, 200, f'{{"response": {{"total": "3", "data": [{other}]}}}}'),
        page(4, 2, 0, 200, '{"response": {"total": 1, "data": {"no": "array"}}}'),
        page(5, 2, 0, 200, '{"response": {"to'),
    ]
    pages = spark.createDataFrame(rows, "page_id long, request_id long, offset int, http_status int, fetched_at timestamp, body string")
    assert sorted(tuple(r) for r in audit.retail_total_reconciliation(pages).collect()) == [
        (1, 2, 1, 3, 3, 2, 1, False), (2, 0, 2, None, 0, 0, None, None)]
    got = {r.page_id: (r.reason, r.recovered) for r in audit.rejected_retail_pages(pages).collect()}
    assert got == {2: ("status", True), 4: ("body", False), 5: ("body", False)}


def test_store_switches_tables_together_and_keeps_them_when_stopped(spark, tmp_path, monkeypatch):
    from wattpanel.sources import store as S

    store = TableStore(spark, str(tmp_path))
    old, new = (spark.createDataFrame([(v,)], "v int") for v in (1, 2))

    def content():
        fresh = TableStore(spark, str(tmp_path))
        return [fresh.read(n).first().v for n in ("a", "b")]

    for name in ("a", "b"):
        store.write(old, name)
    store.write(new, "a", publish=False)
    assert content() == [1, 1]
    store.write(new, "b", publish=False)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(S, "write_text", stop)
        with pytest.raises(KeyboardInterrupt):
            store.publish()
    assert content() == [1, 1]
    store.publish()
    assert content() == [2, 2]


def test_store_replaces_only_touched_slices(spark, tmp_path):
    from pyspark.sql import functions as F

    store = TableStore(spark, str(tmp_path))
    store.write_slices(spark.createDataFrame([("a", 1), ("b", 1)], "k string, v int"), "t", F.col("k"))
    untouched = store._manifest()[1]["t"]["a"]
    store.write_slices(spark.createDataFrame([("b", 2), ("c", 2)], "k string, v int"), "t", F.col("k"))
    store.drop_replaced()
    assert sorted(tuple(r) for r in store.read("t").collect()) == [("a", 1), ("b", 2), ("c", 2)]
    assert store._manifest()[1]["t"]["a"] == untouched
    assert [tuple(r) for r in store.read("t", ["b"]).collect()] == [("b", 2)]
    assert store.read("t", ["x"]) is None and store.read("other") is None


def test_only_own_layers_can_be_dropped(spark, tmp_path):
    layer = materialize(spark.range(5), "trial")
    again = spark.read.parquet(*layer.inputFiles())
    drop_layer(again)
    assert again.count() == 5
    files = layer.inputFiles()
    drop_layer(layer)
    assert files and not any(os.path.exists(f.removeprefix("file://").removeprefix("file:")) for f in files)
