"""All-or-nothing loads, ids, resume, and the set-based history."""

from __future__ import annotations

import datetime as dt
import glob

import pytest
from pyspark.sql import functions as F

from evfleet.plans import history
from evfleet.plans.feed import checked_entries, latest_entries
from evfleet.sources.tables import read_table
from tests.feedmaker import feed

UTC = dt.timezone.utc
T1 = dt.datetime(2024, 1, 1, 10, 0, tzinfo=UTC)
T2 = dt.datetime(2024, 2, 1, 10, 0, tzinfo=UTC)
T3 = dt.datetime(2024, 3, 1, 10, 0, tzinfo=UTC)
FIELDS = ["dol_vehicle_id", "county", "electric_range", "ev_type"]


def _docs(spark):
    # made-up documents for the test
    return feed(
        spark,
        [
            (1, T1, FIELDS, [("A", "King", "200", None), ("B", "Pierce", "30", None), (None, "Yakima", "10", None)]),
            (2, T2, FIELDS, [("A", "Kitsap", None, None), ("C", "Clark", "50", None), (None, "Yakima", "10", None)]),
            # one bad vehicle type rejects the whole document, later valid key included
            (3, T3, FIELDS, [("A", "Lewis", "1", "BEV"), ("A", "Lewis", "1", None)]),
        ],
    )


def _rows(df):
    return sorted(
        (r.id, r.dol_vehicle_id, r.county, r.electric_range, r.created_at) for r in df.collect()
    )


def test_county_churn_balances_the_change_log(spark, sf001):
    churn = history.county_churn_at(spark, sf001)
    totals = churn.agg(F.sum("moved_in"), F.sum("moved_out")).first()
    log = history.vehicle_change_log_at(spark, sf001)
    moves = log.filter(F.array_contains("changed_fields", "county")).count()
    assert totals[0] == totals[1] == moves


def _values(df):
    return sorted(((r.dol_vehicle_id, r.county, r.electric_range, r.created_at) for r in df.collect()), key=repr)
