"""Questions about places against plain Python, on the landed tables and made-up rows."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pandas as pd
import pytest

from evfleet.plans import places
from evfleet.schema import REGISTRATION_SCHEMA


def landed(root, columns):
    frame = pd.read_parquet(os.path.join(root, "registrations.parquet"), columns=columns).astype(object)
    return frame.where(frame.notna(), None).itertuples(index=False)


def table(spark, rows):
    """Made-up registrations from dicts; all other columns are NULL."""
    full = [tuple(row.get(f.name, i if f.name == "id" else None) for f in REGISTRATION_SCHEMA) for i, row in enumerate(rows)]
    schema = REGISTRATION_SCHEMA.simpleString()[7:-1].replace(":", " ")
    return spark.createDataFrame(full, schema)


# ------------------------------------------------------------ price and area


def six_places(value):
    return (Decimal(value.numerator) / value.denominator).quantize(Decimal("0.000001"), ROUND_HALF_UP)


def explained(rows):
    """rows of (county, city, zip_code, price)"""
    priced = [(areas, Fraction(price)) for *areas, price in rows if price is not None and price > 0]
    found = []
    for i, level in enumerate(["county", "city", "zip_code"]):
        groups = defaultdict(list)
        for areas, price in priced:
            if areas[i] is not None:
                groups[areas[i]].append(price)
        groups = [g for g in groups.values() if len(g) >= 10]
        every = [price for g in groups for price in g]
        if not every:
            found.append((level, 0, 0, None, None))
            continue
        mean = sum(every) / len(every)
        total = sum((p - mean) ** 2 for p in every)
        between = sum(len(g) * (sum(g) / len(g) - mean) ** 2 for g in groups)
        found.append((level, len(every), len(groups), six_places(between / total) if total else None, six_places(Fraction(len(groups) - 1, len(every) - 1))))
    return sorted(found)


def got(frame):
    return sorted(tuple(r) for r in frame.collect())


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_price_explained_by_area(spark, request, which):
    root = request.getfixturevalue(which)
    rows = landed(root, ["county", "city", "zip_code", "base_msrp"])
    assert got(places.price_explained_by_area_at(spark, root)) == explained(rows)


def test_price_explained_by_area_of_few_rows(spark):
    highest = Decimal("9999999999.99")
    cases = [
        [],
        [("A", "a", "1", Decimal(5))] * 9,
        [("A", "a", "1", Decimal(5))] * 25,
        [("A", "a", None, Decimal(5))] * 10 + [("B", None, None, Decimal(7))] * 11 + [("B", "a", None, Decimal(0))] * 11,
        [(str(i % 3), str(i % 2), "1", highest - i % 5) for i in range(90)],
        [("A", str(i % 3), str(i % 2), Decimal("0.01") if i % 7 else highest) for i in range(90)],
    ]
    for rows in cases:
        frame = table(spark, [dict(zip(["county", "city", "zip_code", "base_msrp"], row)) for row in rows])
        assert got(places.price_explained_by_area(frame)) == explained(rows)


# --------------------------------------------------------- models and cities


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_model_spread_across_cities(spark, request, which):
    root = request.getfixturevalue(which)
    rows = [r for r in landed(root, ["state", "city", "make", "model"]) if r.state == "WA" and None not in r]
    every, models = Counter(r.city for r in rows), defaultdict(Counter)
    for r in rows:
        models[r.make, r.model][r.city] += 1
    found = {(r.make, r.model): r for r in places.model_spread_across_cities_at(spark, root).collect()}
    assert found.keys() == models.keys()
    for model, cities in models.items():
        row, n = found[model], cities.total()
        top = min(cities, key=lambda c: (-cities[c], c.encode()))
        assert (row.vehicles, row.cities, row.top_city, row.top_city_vehicles) == (n, len(cities), top, cities[top])
        apart = sum(abs(cities[c] / n - every[c] / len(rows)) for c in every) / 2
        assert math.isclose(row.unevenness, apart, abs_tol=1e-12)


# ------------------------------------------------------------ places in reach


def counted(rows):
    return Counter((a, b) for a, b in rows if a is not None and b is not None and abs(a) <= 90 and abs(b) <= 180)


def kilometres(p, q):
    (a, b), (c, d) = ([math.radians(float(x)) for x in place] for place in (p, q))
    half = math.sin((c - a) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((d - b) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(1, half)))


def reach(at, radius):
    return {p: {q for q in at if kilometres(p, q) <= radius} for p in at}


def sites(at, near, wanted):
    chosen, covered = [], set()
    while len(chosen) < wanted and len(covered) < len(at):
        gain = {p: sum(at[q] for q in near[p] - covered) for p in at}
        best = min(at, key=lambda p: (-gain[p], p))
        covered |= near[best]
        chosen.append((len(chosen) + 1, *best, gain[best], sum(at[q] for q in covered)))
    return chosen


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_places_match_all_pairs(spark, request, which):
    root = request.getfixturevalue(which)
    at = counted(landed(root, ["latitude", "longitude"]))
    near = reach(at, 25)
    assert got(places.vehicles_within_reach_at(spark, root)) == sorted((*p, at[p], sum(at[q] for q in near[p])) for p in at)
    assert got(places.charging_sites_at(spark, root)) == sites(at, near, 20)


def test_places_at_the_poles_and_the_180th_meridian(spark):
    made_up = [
        (90, 0), (90, 50), (89.9, 170), (89.9, -10), (89.8, 90), (-90, 1), (-89.95, 180), (10, 180), (10, -180), (10, 179.9),
        (10, -179.9), (10.1, -179.95), (0, 0), (0, 0), (0, 0.2), (0, 0.3), (0.2, 0), (95, 0), (0, 200), (None, 1), (1, None), (60, 0), (60, 0.4),
    ]
    rows = [tuple(None if v is None else Decimal(str(v)).quantize(Decimal("0.000001")) for v in row) for row in made_up]
    frame, at = table(spark, [{"latitude": a, "longitude": b} for a, b in rows]), counted(rows)
    for radius in (0, 25, 9000, 30_000):
        near = reach(at, radius)
        assert got(places.vehicles_within_reach(frame, radius)) == sorted((*p, at[p], sum(at[q] for q in near[p])) for p in at)
    assert got(places.charging_sites(frame, 4)) == sites(at, reach(at, 25), 4)
    assert got(places.charging_sites(frame, 9, 30_000)) == sites(at, reach(at, 30_000), 9)
    assert got(places.charging_sites(frame.limit(0))) == []


def test_pairs_of_some_places_only(spark):
    # made-up places: two close together, one far away
    reg = table(spark, [{"latitude": Decimal(a), "longitude": Decimal(-120)} for a in ("47.0", "47.1", "47.1", "40.0")])
    every = places.counted_places(reg, 25)
    pairs = places.places_in_reach(every, every.filter("place.latitude = 47"), 25).collect()
    assert sorted((float(p.place.latitude), float(p.near.latitude), p.vehicles, p.near_vehicles) for p in pairs) == [
        (47.0, 47.0, 1, 1), (47.1, 47.0, 2, 1)]
