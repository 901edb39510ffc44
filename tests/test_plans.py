"""Plan shapes that matter at scale, and independence from partitioning."""

from __future__ import annotations

import datetime as dt

import pytest

from evfleet.plans import feed, reports
from evfleet.plans.feed import checked_entries, latest_entries
from evfleet.sources import header
from evfleet.sources.tables import read_table
from tests.helpers import assert_same_rows


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_prune_columns_and_combine_map_side(spark, sf001):
    plan = _plan(reports.msrp_by_zip_at(spark, sf001))
    assert "ReadSchema: struct<zip_code:string,base_msrp:decimal(12,2)>" in plan
    assert "PushedFilters: [IsNotNull(base_msrp), IsNotNull(zip_code)]" in plan
    assert plan.count("partial_") >= 1 or "PartialMerge" in plan or "ObjectHashAggregate" in plan


def test_header_side_is_broadcast(spark, sf001):
    df = header.extract_raw_fields_at(spark, sf001)
    df.collect()
    assert "BroadcastHashJoin" in _plan(df)


PROPERTY_CASES = [
    reports.top_models_per_city_at,
    reports.msrp_by_zip_all_groups_at,
    reports.top_counties_per_utility_nested_at,
    feed.latest_entry_per_vehicle_at,
]


@pytest.mark.parametrize("job", PROPERTY_CASES, ids=[j.__name__ for j in PROPERTY_CASES])
def test_results_do_not_depend_on_partitions(spark, odd, job):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = job(spark, odd).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        many = job(spark, odd)
        assert_same_rows(many, few)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
