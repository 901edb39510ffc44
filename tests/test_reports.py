"""The reports against the same rules in plain SQL, and hand-made cases."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest

from evfleet.plans import reports
from evfleet.schema import BEV, REGISTRATION_SCHEMA
from tests.helpers import assert_same_rows, duckdb_rows

CASES = [
    (reports.top_counties_at, reports.TOP_COUNTIES_SQL, True),
    (reports.range_by_ev_type_at, reports.RANGE_BY_EV_TYPE_SQL, True),
    (reports.msrp_by_zip_at, reports.MSRP_BY_ZIP_SQL, True),
    (reports.msrp_by_zip_all_groups_at, reports.MSRP_BY_ZIP_ALL_GROUPS_SQL, False),
    (reports.top_utilities_at, reports.TOP_UTILITIES_SQL, True),
    (reports.utility_share_by_county_at, reports.UTILITY_SHARE_BY_COUNTY_SQL, False),
    (reports.registrations_by_model_year_at, reports.REGISTRATIONS_BY_MODEL_YEAR_SQL, False),
    (reports.out_of_state_registrations_at, reports.OUT_OF_STATE_REGISTRATIONS_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_report_matches_sql(spark, request, which, job, sql, ordered):
    root = request.getfixturevalue(which)
    assert_same_rows(job(spark, root), duckdb_rows(root, sql), ordered=ordered)


def _top_five(pairs):
    """The five most frequent items of each group, as (group, item, count) in order."""
    groups = {}
    for (group, item), n in Counter(pairs).items():
        groups.setdefault(group, []).append((-n, item))
    return [(group, *item, -n) for group in sorted(groups) for n, item in sorted(groups[group])[:5]]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_rankings_within_groups_match_counts(spark, request, which):
    root = request.getfixturevalue(which)
    rows = duckdb_rows(root, "SELECT state, city, make, model, electric_utility, county FROM registrations")
    cars = [(city, (make, model)) for state, city, make, model, *_ in rows if state == "WA" and None not in (city, make, model)]
    served = [(utility or "Unknown", (county or "Unknown",)) for *_, utility, county in rows]
    for flat, nested, want in (
        (reports.top_models_per_city_at, reports.top_models_per_city_nested_at, _top_five(cars)),
        (reports.top_counties_per_utility_at, reports.top_counties_per_utility_nested_at, _top_five(served)),
    ):
        assert [tuple(r) for r in flat(spark, root).collect()] == want
        lists = [(group, *item) for group, items in nested(spark, root).collect() for item in items]
        assert sorted(lists, key=lambda r: r[0]) == want


def _table(spark, rows):
    """Made-up registration rows from (county, state, utility, ev_type, range, zip, msrp)."""
    full = []
    for i, (county, state, utility, ev_type, rng, zip_code, msrp) in enumerate(rows, 1):
        full.append(
            (i, str(i), None, county, "Seattle", state, zip_code, None, None, None,
             None, None, None, ev_type, None, rng, msrp, utility,
             dt.datetime(2024, 1, 1))
        )
    return spark.createDataFrame(full, REGISTRATION_SCHEMA)


def test_top_counties_unknown_twice(spark):
    rows = [("King", "WA", None, None, None, None, None)] * 3
    rows += [("Pierce", "WA", None, None, None, None, None)] * 2
    rows += [(None, "WA", None, None, None, None, None)] * 2
    rows += [("Unknown", "WA", None, None, None, None, None)]
    rows += [("Multnomah", "OR", None, None, None, None, None)] * 5
    got = reports.top_counties(_table(spark, rows), 30).collect()
    assert [tuple(r) for r in got] == [("King", 3), ("Pierce", 2), ("Unknown", 2), ("Unknown", 1)]


def test_utilities_label_after_and_before_grouping(spark):
    rows = [("King", "WA", None, None, None, None, None)] * 2
    rows += [("King", "WA", "Unknown", None, None, None, None)]
    rows += [("King", "WA", "Acme", None, None, None, None)]
    t = _table(spark, rows)
    assert [tuple(r) for r in reports.top_utilities(t).collect()] == [
        ("Unknown", 2), ("Acme", 1), ("Unknown", 1)]
    assert [tuple(r) for r in reports.top_counties_per_utility(t).collect()] == [
        ("Acme", "King", 1), ("Unknown", "King", 3)]


def test_range_mean_and_median(spark):
    rows = [("K", "WA", None, BEV, r, None, None) for r in (0, 200, 215, None)]
    rows += [("K", "OR", None, BEV, 300, None, None)]
    (row,) = reports.range_by_ev_type(_table(spark, rows)).collect()
    assert row.vehicles == 4
    assert row.avg_electric_range == Decimal("178.75")
    assert row.median_range == 207.5


def test_msrp_cents_are_exact(spark):
    rows = [("K", "WA", None, None, None, "98101", Decimal(p)) for p in range(10000, 100001, 10000)]
    rows += [("K", "WA", None, None, None, "98102", Decimal(p)) for p in range(1, 10)]
    rows += [("K", "WA", None, None, None, "98102", None)]
    got = reports.msrp_by_zip(_table(spark, rows)).collect()
    assert [tuple(r) for r in got] == [
        ("98101", 10, Decimal("55000.00"), Decimal("55000.00"), Decimal("91000.00"))]
    # a mean of 0.004999.. must round down, and a median of 0.035 up
    rows = [("K", "WA", None, None, None, "1", Decimal("0.01"))] * 10000
    rows += [("K", "WA", None, None, None, "1", Decimal("0.00"))] * 10001
    rows += [("K", "WA", None, None, None, "2", Decimal(p)) for p in ("0.01", "0.06")] * 5
    got = {r.zip_code: r for r in reports.msrp_by_zip(_table(spark, rows)).collect()}
    assert got["1"].avg_msrp == Decimal("0.00")
    assert got["2"].median_msrp == Decimal("0.04")


def test_msrp_tie_cut_by_zip(spark):
    rows = [("K", "WA", None, None, None, f"{z:05d}", Decimal(0)) for z in range(51) for _ in range(10)]
    got = reports.msrp_by_zip(_table(spark, rows)).collect()
    assert [r.zip_code for r in got] == [f"{z:05d}" for z in range(50)]


def test_top_counties_plan_prunes_and_pushes(spark, sf001):
    plan = reports.top_counties_at(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
    assert "PushedFilters: [IsNotNull(state), EqualTo(state,WA)]" in plan
    assert "ReadSchema: struct<county:string,state:string>" in plan


def test_models_per_city_uses_window_group_limit(spark, sf001):
    df = reports.top_models_per_city_at(spark, sf001)
    assert "WindowGroupLimit" in df._jdf.queryExecution().executedPlan().toString()
