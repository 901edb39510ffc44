"""The whole refresh, repeated refreshes, and a rebuild from raw files."""

from __future__ import annotations

import datetime as dt
import json
from evfleet.plans import  quality

FIELDS = ["dol_vehicle_id", "county", "electric_range", "ev_type"]
DAYS = [dt.datetime(2024, 1, d, 10, 0, tzinfo=dt.timezone.utc) for d in range(1, 5)]


def test_copies_that_disagree(spark):
    # made-up arrivals for the test
    arrivals = [(1, 0, ["a", None]), (1, 0, ["a", None]), (1, 1, ["a", None, "x"]), (1, 1, ["a", ""]), (1, 1, ["a", ""]),
                (1, 2, None), (1, 2, []), (1, 3, None), (1, 3, ["b"]), (1, 4, ["c"])]
    found = quality.row_copies_disagree(spark.createDataFrame(arrivals, "file_id long, ord long, cells array<string>"))
    assert sorted(tuple(r) for r in found.collect()) == [(1, 1, 3, 2, [1, 2]), (1, 2, 2, 2, []), (1, 3, 2, 2, [0])]
