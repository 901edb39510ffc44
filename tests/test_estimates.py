"""Approximate queries stay inside their promised error bounds."""

from __future__ import annotations

import math

import pytest

from evfleet.plans import estimates
from evfleet.sources.header import EXTRACT_RAW_FIELDS_SQL
from tests.helpers import assert_same_rows, duckdb_rows

ROOTS = ["sf001", "odd"]


@pytest.mark.parametrize("which", ROOTS)
def test_distinct_vehicles_within_bound(spark, request, which):
    root = request.getfixturevalue(which)
    exact = dict(duckdb_rows(root, f"SELECT county, COUNT(DISTINCT dol_vehicle_id) FROM ({EXTRACT_RAW_FIELDS_SQL}) GROUP BY county"))
    got = {r.county: r.approx_vehicles for r in estimates.approx_distinct_vehicles_by_county_at(spark, root).collect()}
    assert got.keys() == exact.keys()
    for county, n in exact.items():
        assert abs(got[county] - n) <= max(0.05 * n, 2), county


@pytest.mark.parametrize("which", ROOTS)
def test_top_makes_within_bound(spark, request, which):
    root = request.getfixturevalue(which)
    counts = dict(duckdb_rows(root, f"SELECT make, COUNT(*) FROM ({EXTRACT_RAW_FIELDS_SQL}) WHERE make IS NOT NULL GROUP BY make"))
    n = sum(counts.values())
    got = {r.make: r.approx_entries for r in estimates.approx_top_makes_at(spark, root).collect()}
    for make, c in counts.items():
        if c >= 0.02 * n:
            assert make in got
        if c < 0.015 * n:
            assert make not in got
    for make, a in got.items():
        assert abs(a - counts[make]) <= 0.005 * n


def _rank_bounds(values, p):
    n = len(values)
    lo = max(0, math.floor(p * (n - 1) - 0.01 * n))
    hi = min(n - 1, math.ceil(p * (n - 1) + 0.01 * n))
    return values[lo], values[hi]


@pytest.mark.parametrize("which", ROOTS)
def test_percentile_sketches_within_rank_bound(spark, request, which):
    root = request.getfixturevalue(which)
    prices = {}
    for z, p in duckdb_rows(root, "SELECT zip_code, base_msrp FROM registrations WHERE base_msrp IS NOT NULL AND zip_code IS NOT NULL"):
        prices.setdefault(z, []).append(p)
    got = estimates.approx_msrp_percentiles_by_zip_at(spark, root).collect()
    assert {r.zip_code for r in got} == {z for z, v in prices.items() if len(v) >= 10}
    for r in got:
        vals = sorted(prices[r.zip_code])
        assert r.n == len(vals)
        for q, est in ((0.5, r.approx_median), (0.9, r.approx_p90)):
            lo, hi = _rank_bounds(vals, q)
            assert lo <= est <= hi and est in vals
    ranges = {}
    for t, v in duckdb_rows(root, "SELECT ev_type, electric_range FROM registrations WHERE electric_range IS NOT NULL AND ev_type IN ('Battery Electric Vehicle (BEV)', 'Plug-in Hybrid Electric Vehicle (PHEV)')"):
        ranges.setdefault(t, []).append(v)
    for r in estimates.approx_range_median_by_ev_type_at(spark, root).collect():
        vals = sorted(ranges[r.ev_type])
        lo, hi = _rank_bounds(vals, 0.5)
        assert r.vehicles == len(vals) and lo <= r.approx_median <= hi


@pytest.mark.parametrize("which", ROOTS)
def test_top_makes_match_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same_rows(estimates.approx_top_makes_at(spark, root), duckdb_rows(root, estimates.APPROX_TOP_MAKES_SQL))
