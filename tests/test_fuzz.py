"""Seeded random text through the cleaners, against the Python statements."""

from __future__ import annotations

import json
import random

from pyspark.sql import functions as F

from evfleet.functions.ev_type import canonical_ev_type
from evfleet.functions.numbers import parse_int32, parse_price
from evfleet.functions.points import decode_point
from tests import brute

PIECES = ["0", "1", "7", "42", "2021", "_", "+", "-", ".", "e", "E", ",", " ", "\t", " ",
          "　", "１", "٣", "$", "x", "nan", "inf", "3000000000", "9999999999.995"]


def _text(rng):
    return "".join(rng.choice(PIECES) for _ in range(rng.randint(0, 6)))


def test_numbers_match_python(spark):
    rng = random.Random(7)
    samples = [_text(rng) for _ in range(4000)] + [None]
    df = spark.createDataFrame([(s,) for s in samples], "s string")
    i, io = parse_int32(F.col("s"))
    p, po = parse_price(F.col("s"))
    got = df.select("s", i.alias("i"), io.alias("io"), p.alias("p"), po.alias("po")).collect()
    for r in got:
        assert (r.i, bool(r.io)) == brute.clean_int(r.s), repr(r.s)
        assert (r.p, bool(r.po)) == brute.clean_price(r.s), repr(r.s)


def test_vehicle_types_match_python(spark):
    rng = random.Random(11)
    words = ["Battery Electric", "Plug-in Hybrid", " ", "\t", "Vehicle", "(BEV)", "bev", "", "x"]
    samples = ["".join(rng.choice(words) for _ in range(rng.randint(0, 3))) for _ in range(1000)]
    df = spark.createDataFrame([(s,) for s in samples], "s string")
    for r in df.select("s", canonical_ev_type(F.col("s")).alias("t")).collect():
        assert r.t == brute.ev_type(r.s)[0], repr(r.s)


def test_points_match_python(spark):
    rng = random.Random(13)
    values = [1.5, -122.3, 47.6, "47.6", " 12 ", "x", None, True, 1000, 999.9999995, [], {}, "1e2"]
    samples = []
    for _ in range(1500):
        coords = [rng.choice(values) for _ in range(rng.choice([1, 2, 2, 2, 3]))]
        obj = rng.choice([{"type": "Point", "coordinates": coords}, {"coordinates": coords}, coords])
        text = json.dumps(obj)
        samples.append(rng.choice([text, text + " ", "POINT (1 2)", text.replace('"', "'")]))
    df = spark.createDataFrame([(s,) for s in samples], "s string")
    lat, lon, over = decode_point(F.col("s"))
    for r in df.select("s", lat.alias("a"), lon.alias("o"), over.alias("v")).collect():
        assert (r.a, r.o, r.v) == brute.point(r.s), r.s
