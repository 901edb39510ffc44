"""Graph components and clusters against brute-force Python versions."""

from __future__ import annotations

import numpy as np
import pytest

from evfleet.plans import regions
from tests.helpers import assert_same_rows, duckdb_rows


def _components(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for c, u in pairs:
        a, b = find(("county", c)), find(("utility", u))
        if a != b:
            parent[a] = b
    groups = {}
    for node in list(parent):
        groups.setdefault(find(node), []).append(node)
    out = {}
    for members in groups.values():
        counties = sorted(n for k, n in members if k == "county")
        utilities = [n for k, n in members if k == "utility"]
        for kind, name in members:
            out[(kind, name)] = (counties[0], len(counties), len(utilities))
    return out


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_components_match_union_find(spark, request, which):
    root = request.getfixturevalue(which)
    pairs = duckdb_rows(root, "SELECT DISTINCT county, electric_utility FROM registrations WHERE county IS NOT NULL AND electric_utility IS NOT NULL")
    expected = _components(pairs)
    got = {(r.node_kind, r.node): (r.region, r.region_counties, r.region_utilities)
           for r in regions.utility_county_components_at(spark, root).collect()}
    assert got == expected


def _lloyd(points, k=8, rounds=100):
    zips = sorted(points, key=lambda z: (-points[z][0], z))[:k]
    xy = np.array([points[z][1:] for z in sorted(points)])
    names = sorted(points)
    centers = np.array([points[z][1:] for z in zips])
    prev = None
    for _ in range(rounds):
        d = ((xy[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2)
        assign = d.argmin(axis=1)
        if prev is not None and (assign == prev).all():
            break
        prev = assign
        centers = np.array([xy[assign == i].mean(axis=0) if (assign == i).any() else centers[i]
                            for i in range(len(centers))])
    return dict(zip(names, assign)), centers


def test_clusters_match_numpy(spark, sf001):
    rows = duckdb_rows(sf001, "SELECT zip_code, COUNT(*), AVG(latitude::DOUBLE), AVG(longitude::DOUBLE) FROM registrations WHERE zip_code IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY zip_code")
    points = {z: (n, lat, lon) for z, n, lat, lon in rows}
    assign, centers = _lloyd(points)
    got = regions.zip_region_clusters_at(spark, sf001).collect()
    assert len(got) == len(points)
    agree = sum(1 for r in got if r.cluster == assign[r.zip_code])
    assert agree == len(got)
    for r in got:
        assert abs(r.center_lat - centers[r.cluster][0]) < 1e-6
        assert abs(r.center_lon - centers[r.cluster][1]) < 1e-6


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_components_match_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same_rows(
        regions.utility_county_components_at(spark, root),
        duckdb_rows(root, regions.UTILITY_COUNTY_COMPONENTS_SQL),
    )
