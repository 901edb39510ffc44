"""Header resolution, raw fields and the cleaning rules on real entries."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from evfleet.functions.ev_type import canonical_ev_type
from evfleet.functions.numbers import parse_int32, parse_price
from evfleet.functions.points import decode_point
from evfleet.plans import feed
from evfleet.schema import SOURCE_FIELDS
from evfleet.sources import header
from evfleet.sources.tables import read_table
from tests import brute
from tests.helpers import assert_same_rows, duckdb_rows

ROOTS = ["sf001", "odd"]


@pytest.mark.parametrize("which", ROOTS)
def test_resolve_header_matches_sql(spark, request, which):
    root = request.getfixturevalue(which)
    df = header.resolve_feed_header(read_table(spark, root, "feed_files"))
    assert_same_rows(df, duckdb_rows(root, header.RESOLVE_FEED_HEADER_SQL))


@pytest.mark.parametrize("which", ROOTS)
def test_extract_raw_fields_matches_sql(spark, request, which):
    root = request.getfixturevalue(which)
    df = header.extract_raw_fields(
        read_table(spark, root, "feed_files"), read_table(spark, root, "feed_rows")
    )
    assert_same_rows(df, duckdb_rows(root, header.EXTRACT_RAW_FIELDS_SQL))


@pytest.mark.parametrize("which", ROOTS)
def test_cleaners_match_brute_force_on_every_entry(spark, request, which):
    root = request.getfixturevalue(which)
    raw = duckdb_rows(
        root,
        "SELECT file_id, ord, model_year, electric_range, base_msrp, ev_type, geocoded_column FROM ("
        + header.EXTRACT_RAW_FIELDS_SQL
        + ")",
    )
    expected = []
    for file_id, ord_, my, rng, msrp, evt, geo in raw:
        my_v, my_o = brute.clean_int(my)
        r_v, r_o = brute.clean_int(rng)
        p_v, p_o = brute.clean_price(msrp)
        e_v, e_ok = brute.ev_type(evt)
        lat, lon, g_o = brute.point(geo)
        expected.append((file_id, ord_, my_v, r_v, p_v, e_v, lat, lon, my_o, r_o, p_o, g_o, not e_ok))
    checked = feed.checked_entries_at(spark, root)
    got = checked.select(
        "file_id", "ord", "model_year", "electric_range", "base_msrp", "ev_type",
        "latitude", "longitude", "model_year_over", "electric_range_over",
        "base_msrp_over", "geocoded_column_over", "ev_type_bad",
    )
    assert_same_rows(got, expected)


NUMBER_CASES = [
    (None, None, None), ("", None, None), ("abc", None, None), ("$5", None, None),
    ("1d", None, None), ("0x1p3", None, None), ("0", 0, "0.00"), (" 12 ", 12, "12.00"),
    ("\t12 ", 12, "12.00"), ("+5", 5, "5.00"), ("1_000", 1000, "1000.00"),
    ("1,000", None, "1000.00"), ("1e3", None, "1000.00"), ("12.0", None, "12.00"),
    ("1.005", None, "1.01"), ("-0.125", None, "-0.13"), ("nan", None, None),
    ("inf", None, None), ("２０２３", 2023, "2023.00"), (".5", None, "0.50"),
    ("525e2", None, "52500.00"), ("0e999", None, "0.00"), ("-0.0e9999999999", None, "0.00"),
    ("1e-999", None, "0.00"), ("7e-99999999999", None, "0.00"),
]


def test_number_cases(spark):
    df = spark.createDataFrame([(c[0],) for c in NUMBER_CASES], "s string")
    i, i_over = parse_int32(F.col("s"))
    p, p_over = parse_price(F.col("s"))
    got = df.select(i.alias("i"), i_over.alias("io"), p.alias("p"), p_over.alias("po")).collect()
    for (text, want_i, want_p), row in zip(NUMBER_CASES, got):
        assert row.i == want_i, text
        assert row.p == (Decimal(want_p) if want_p else None), text
        assert not row.io and not row.po, text


def test_number_overflow(spark):
    df = spark.createDataFrame([("3000000000",), ("10000000000",), ("9999999999.995",)], "s string")
    i, i_over = parse_int32(F.col("s"))
    p, p_over = parse_price(F.col("s"))
    rows = df.select(i.alias("i"), i_over.alias("io"), p.alias("p"), p_over.alias("po")).collect()
    assert [(r.i, r.io) for r in rows] == [(None, True), (None, True), (None, False)]
    assert [(r.p, r.po) for r in rows] == [
        (Decimal("3000000000.00"), False), (None, True), (None, True)]


EV_CASES = [
    (None, None), ("", None), (" Battery Electric", brute.BEV),
    ("Plug-in Hybrid car", brute.PHEV), ("battery electric", "battery electric"),
    ("BEV", "BEV"), ("   ", ""),
]


def test_ev_type_cases(spark):
    df = spark.createDataFrame([(c[0],) for c in EV_CASES], "s string")
    got = [r[0] for r in df.select(canonical_ev_type(F.col("s"))).collect()]
    assert got == [c[1] for c in EV_CASES]


POINT_CASES = [
    ('{"coordinates": [-122.3, 47.6]}', ("47.600000", "-122.300000"), False),
    ('{"coordinates": ["-122.3", "47.6"]}', ("47.600000", "-122.300000"), False),
    ('{"coordinates": [0, 0]}', ("0.000000", "0.000000"), False),
    ('{"coordinates": [1, 2, 3]}', None, False),
    ('{"coordinates": [null, 2]}', None, False),
    ('{"coordinates": ["x", 2]}', None, False),
    ("{}", None, False), ("[1, 2]", None, False), ("POINT (1 2)", None, False),
    ("{'coordinates': [1, 2]}", None, False),
    ('{"coordinates": [1000, 2]}', None, True),
    ('{"coordinates": [1, 2]} trailing', None, False),
    ('{"coordinates": [-122, 47]} {"a": 1}', None, False),
    ('{"coordinates": [-122, 47]}, {"a": 1}', None, False),
    ('{"coordinates": [-122, 47]}] [{"a": 1}', None, False),
    ('{"coordinates": [-122, 47], "b": [{}]}', ("47.000000", "-122.000000"), False),
]


def test_point_cases(spark):
    df = spark.createDataFrame([(c[0],) for c in POINT_CASES], "s string")
    lat, lon, over = decode_point(F.col("s"))
    got = df.select(lat.alias("lat"), lon.alias("lon"), over.alias("o")).collect()
    for (text, want, want_over), row in zip(POINT_CASES, got):
        if want is None:
            assert (row.lat, row.lon) == (None, None), text
        else:
            assert (row.lat, row.lon) == (Decimal(want[0]), Decimal(want[1])), text
        assert row.o == want_over, text


def test_envelope_header_example(spark):
    # made-up header and entries for the test
    cols = [(":sid", ["hidden"]), ("dol_vehicle_id", None), (None, None),
            ("county", ["hidden", "other"]), ("geocoded_column", None)]
    files = spark.createDataFrame(
        [(1, [{"fieldName": f, "flags": fl, "dataTypeName": None, "name": None} for f, fl in cols])],
        "file_id long, columns array<struct<fieldName:string,flags:array<string>,dataTypeName:string,name:string>>",
    )
    rows = spark.createDataFrame(
        [(1, 0, ["r1", "100", "x", "King", '{"type": "Point", "coordinates": [-122.3, 47.6]}']),
         (1, 1, ["r2", "101", "x", "", "POINT (-122.3 47.6)"]),
         (1, 2, ["r3", "102"]), (1, 3, None), (1, 3, None)],
        "file_id long, ord long, cells array<string>",
    )
    got = feed.checked_entries(files, rows).orderBy("ord").select(
        "ord", "dol_vehicle_id", "county", "latitude", "longitude").collect()
    assert [tuple(r) for r in got] == [
        (0, "100", "King", Decimal("47.6"), Decimal("-122.3")),
        (1, "101", "", None, None), (2, "102", None, None, None), (3, None, None, None, None)]


def test_latest_entry_keeps_null_keys(spark):
    # made-up entries for the test
    rows = spark.createDataFrame(
        [(1, 0, ["D", "King"]), (1, 1, ["D", "Clark"]), (1, 2, [None, "X"]), (1, 3, [None, "Y"]),
         (1, 4, [" D", "Z"])],
        "file_id long, ord long, cells array<string>",
    )
    files = spark.createDataFrame(
        [(1, [{"fieldName": "dol_vehicle_id", "flags": None, "dataTypeName": None, "name": None},
              {"fieldName": "county", "flags": None, "dataTypeName": None, "name": None}])],
        "file_id long, columns array<struct<fieldName:string,flags:array<string>,dataTypeName:string,name:string>>",
    )
    kept = feed.latest_entries(feed.checked_entries(files, rows))
    got = sorted((r.ord, r.dol_vehicle_id, r.county, r.repeated_entries, r.first_ord) for r in kept.collect())
    assert got == [(1, "D", "Clark", 2, 0), (2, None, "X", 1, 2), (3, None, "Y", 1, 3), (4, " D", "Z", 1, 4)]


@pytest.mark.parametrize("which", ROOTS)
def test_latest_entry_matches_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same_rows(feed.latest_entry_per_vehicle_at(spark, root), duckdb_rows(root, feed.LATEST_ENTRY_PER_VEHICLE_SQL))


def test_a_point_is_parsed_once_for_each_entry(spark):
    raw = spark.range(1).select(
        F.lit(1).alias("file_id"), F.col("id").alias("ord"), *[F.col("id").cast("string").alias(c) for c in SOURCE_FIELDS]
    )
    checked = feed.check_raw_fields(raw).select("latitude", "longitude", "geocoded_column_over")
    plan = checked._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(") == 1
