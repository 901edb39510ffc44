"""Ranks and overtaken rows against all pairs, on documents made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

from evfleet.operators import ordering
from evfleet.plans import quality
from evfleet.schema import FEED_FILES_SCHEMA

START = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def test_ranks(spark):
    values = random.Random(1).sample(range(10_000), 3000)
    ranked = ordering.with_rank(spark.createDataFrame([(v,) for v in values], "v long").repartition(7), ["v"], "place")
    assert sorted((r.place, r.v) for r in ranked.collect()) == list(enumerate(sorted(values)))


def test_overtaken_rows(spark):
    chosen = random.Random(2)
    places = list(range(300))
    late = sorted(places, key=lambda p: p + chosen.choice([0, 0, 0, 5, 150]) + chosen.random())
    table = spark.createDataFrame([(a, late.index(a)) for a in places], "a long, b long")
    for rows in (table, table.filter("a < 7"), table.limit(0)):
        pairs = [tuple(r) for r in rows.collect()]
        want = {(a, b, sum(c > a and d < b for c, d in pairs)) for a, b in pairs}
        for block in (10, 300, ordering.BLOCK):
            assert set(map(tuple, ordering.overtaken(rows, ["a"], ["b"], block).collect())) == want


def test_late_documents_with_equal_times_and_early_landings(spark):
    chosen = random.Random(3)
    hours = lambda n: START + dt.timedelta(hours=n, milliseconds=chosen.choice([0, 1, 999]))
    rows = [(i, "u", hours(chosen.randrange(40)), hours(chosen.randrange(-30, 60)), []) for i in range(120)]
    want = []
    for i, _, fetched, landed, _ in rows:
        n = sum((f, j) > (fetched, i) and at < landed for j, _, f, at, _ in rows)
        if n:
            want.append((i, n, (landed - fetched) // dt.timedelta(seconds=1)))
    got = quality.late_landed_documents(spark.createDataFrame(rows, FEED_FILES_SCHEMA)).collect()
    assert sorted(map(tuple, got)) == want and any(delay < 0 for *_, delay in want)
