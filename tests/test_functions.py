"""Scalar expressions: coercion strengths, hashing, name resolution, classification."""

import hashlib

from pyspark.sql import functions as F

from wattpanel.functions.classify import fuel_group, reconciled_label, reconciled_rank, size_class
from wattpanel.functions.coerce import feature_number, lenient_number, rounded_int, strict_number
from wattpanel.functions.hashing import row_hash
from wattpanel.functions.text import (
    normalize_source_name,
    redact_api_key,
    resolve_source_name,
    snake_case,
)
from wattpanel.plans.ingest import RAW_OPS_COLUMNS, RAW_RETAIL_COLUMNS, RETAIL_NAME_OVERRIDES


def test_coercion_strengths(spark):
    cases = {
        "1,200": (1200.0, 1200.0, 1200.0),
        "1 200": (1200.0, 1200.0, None),
        "$12.3": (None, 12.3, None),
        "5d": (None, 5.0, None),
        "1e3": (1000.0, 13.0, 1000.0),
        "100-200": (None, None, None),
        "N/A": (None, None, None),
        "Unknown": (None, None, None),
        "": (None, None, None),
        "NaN": (None, None, None),
        "inf": (None, None, None),
        " 12.5 ": (12.5, 12.5, 12.5),
    }
    df = spark.createDataFrame([(k,) for k in cases], "x string")
    rows = df.select("x", strict_number("x").alias("s"), lenient_number("x").alias("l"), feature_number("x").alias("f")).collect()
    for r in rows:
        assert (r.s, r.l, r.f) == cases[r.x], r.x


def test_rounded_int_half_even(spark):
    df = spark.createDataFrame([("6.0",), ("2.5",), ("3.5",), ("3",), ("x",)], "x string")
    got = {r.x: r.v for r in df.select("x", rounded_int("x").alias("v")).collect()}
    assert got == {"6.0": 6, "2.5": 2, "3.5": 4, "3": 3, "x": None}


def test_row_hash_matches_python(spark):
    df = spark.createDataFrame([(" a ", None, "1.50\t")], "a string, b string, c string")
    got = df.select(row_hash(["a", "b", "c"]).alias("h")).first().h
    assert got == hashlib.sha256("a||1.50".encode()).hexdigest()


def test_redaction_removes_every_key(spark):
    url = "https://x.test/v2?api_key=SECRET1&a=1&api_key=SECRET2"
    got = spark.createDataFrame([(url,)], "u string").select(redact_api_key("u").alias("r")).first().r
    assert "SECRET" not in got and got.count("api_key=REDACTED") == 2 and got.endswith("REDACTED")


def test_header_and_source_names():
    assert snake_case(" Facility Size (Sq Ft) ") == "facility_size_sq_ft"
    assert snake_case("a____b") == "a__b"
    assert normalize_source_name("stateDescription") == "state_description"
    assert resolve_source_name("stateDescription", RAW_RETAIL_COLUMNS) == "statedescription"
    assert resolve_source_name("customers-units", RAW_RETAIL_COLUMNS, RETAIL_NAME_OVERRIDES) == "customerunits"
    assert resolve_source_name("price-units", RAW_RETAIL_COLUMNS) == "price_units"
    assert resolve_source_name("consumption_for_eg_btu", RAW_OPS_COLUMNS) == "consumption_for_eg_btu"
    assert resolve_source_name("fuel_type_description", RAW_OPS_COLUMNS) == "fueltypedescription"


def test_fuel_groups(spark):
    cases = [
        ("ALL", "anything", "total"), ("X", "All Fuels excluding pumped storage", "total"),
        ("SGC", "coal-derived synthesis gas", "coal"), ("NG", "natural gas", "gas"),
        ("NUC", "Nuclear, small modular", "nuclear"), ("HPS", "hydro-electric pumped storage", "renew"),
        ("WWW", "wood and wood-derived fuels", "other"), ("Q", None, "other"),
    ]
    df = spark.createDataFrame([(c, n) for c, n, _ in cases], "c string, n string")
    got = [r.g for r in df.select(fuel_group("c", "n").alias("g")).collect()]
    assert got == [g for _, _, g in cases]


def test_size_class_and_reconcile(spark):
    mws = [None, 0.0, 10.0, 10.5, 50.0, 100.0, 999.0, 999.5]
    df = spark.createDataFrame([(m,) for m in mws], "m double")
    got = [r.r for r in df.select(size_class("m")["rank"].alias("r")).collect()]
    assert got == [1, 1, 2, 3, 3, 4, 5, 6]
    df2 = spark.createDataFrame([("Large (est.)", 1, "Small", 2), ("unknown", 5, "Small", 2), (None, None, "Medium", 3)],
                                "sl string, sn int, dl string, dn int")
    got2 = [(r.l, r.n) for r in df2.select(reconciled_label("sl", "dl").alias("l"), reconciled_rank("sn", "dn").alias("n")).collect()]
    assert got2 == [("Large (est.)", 2), ("Small", 5), ("Medium", 3)]
    assert F is not None
