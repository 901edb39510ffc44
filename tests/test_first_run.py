"""A first run without a stored table, UTC load times, and components of long chains."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from evfleet.functions.time import utc_wall_clock
from evfleet.operators.graph import connected_components
from evfleet.plans import quality


def test_load_times_are_utc_on_a_clock_change_day(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        at = spark.range(1).select(utc_wall_clock(F.lit("2024-03-10T02:30:00.000001Z").cast("timestamp")).alias("t"))
        assert at.first().t == dt.datetime(2024, 3, 10, 2, 30, 0, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_a_long_chain_is_one_component(spark):
    chain = spark.range(300).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    got = connected_components(chain.unionByName(spark.createDataFrame([(900, 901), (902, 901), (903, None)], "src long, dst long")))
    assert sorted(map(tuple, got.collect())) == [(i, 0) for i in range(301)] + [(900, 900), (901, 900), (902, 900)]


def test_a_line_break_makes_a_key_malformed(spark):
    raw = spark.createDataFrame([(1, 0, "123\n"), (1, 1, "123")], "file_id long, ord long, dol_vehicle_id string")
    stored = spark.createDataFrame([("123",)], "dol_vehicle_id string")
    assert [tuple(r) for r in quality.malformed_vehicle_ids(raw, stored).collect()] == [(1, 0, "123\n", True)]


def test_a_malformed_key_that_landed_twice_is_listed_once(spark):
    raw = spark.createDataFrame([(1, 0, " 7"), (1, 0, " 7"), (1, 1, "x")], "file_id long, ord long, dol_vehicle_id string")
    stored = spark.createDataFrame([("7",), ("7",), (None,)], "dol_vehicle_id string")
    got = quality.malformed_vehicle_ids(raw, stored).collect()
    assert sorted(map(tuple, got)) == [(1, 0, " 7", True), (1, 1, "x", False)]
