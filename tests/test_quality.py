"""Data-quality checks against the same rules in plain SQL."""

from __future__ import annotations

import pytest

from evfleet.plans import quality
from tests.helpers import assert_same_rows, duckdb_rows

CASES = [
    (quality.landing_duplicates_at, quality.LANDING_DUPLICATES_SQL),
    (quality.malformed_vehicle_ids_at, quality.MALFORMED_VEHICLE_IDS_SQL),
    (quality.stale_registrations_at, quality.STALE_REGISTRATIONS_SQL),
    (quality.late_landed_documents_at, quality.LATE_LANDED_DOCUMENTS_SQL),
    (quality.spelling_variants_all_fields_at, quality.SPELLING_VARIANTS_ALL_FIELDS_SQL),
    (quality.make_spelling_variants_at, quality.MAKE_SPELLING_VARIANTS_SQL),
    (quality.city_county_conflicts_at, quality.CITY_COUNTY_CONFLICTS_SQL),
    (quality.vin_prefix_conflicts_at, quality.VIN_PREFIX_CONFLICTS_SQL),
    (quality.zip_coordinate_conflicts_at, quality.ZIP_COORDINATE_CONFLICTS_SQL),
    (quality.null_key_reappends_at, quality.NULL_KEY_REAPPENDS_SQL),
    (quality.header_drift_at, quality.HEADER_DRIFT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_check_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same_rows(job(spark, root), duckdb_rows(root, sql))


def test_late_documents_small_case(spark):
    import datetime as dt

    d = dt.datetime
    files = spark.createDataFrame(
        [
            (1, d(2024, 1, 1), d(2024, 1, 20)),  # lands after 2 and 3
            (2, d(2024, 1, 2), d(2024, 1, 3)),
            (3, d(2024, 1, 5), d(2024, 1, 6)),
            (4, d(2024, 1, 7), d(2024, 1, 8)),
        ],
        "file_id long, fetched_at timestamp, landed_at timestamp",
    )
    got = quality.late_landed_documents(files).collect()
    assert [(r.file_id, r.overtaken_by, r.delay_seconds) for r in got] == [(1, 3, 19 * 86400)]


def test_header_drift_statuses(spark, sf001):
    rows = quality.header_drift_at(spark, sf001).collect()
    statuses = {r.status for r in rows}
    assert statuses <= {"missing", "added", "moved", "unknown"}
    assert any(r.status == "unknown" and r.field == "census_tract" for r in rows)
