"""The feed cleaning jobs against the same rules in plain SQL."""

from __future__ import annotations

import pytest

from evfleet.plans import feed, feed_sql, history, quality
from tests.helpers import assert_same_rows, duckdb_rows

CASES = [
    (feed.clean_integer_fields_at, feed_sql.CLEAN_INTEGER_FIELDS_SQL),
    (feed.clean_base_msrp_at, feed_sql.CLEAN_BASE_MSRP_SQL),
    (feed.canonical_ev_type_at, feed_sql.CANONICAL_EV_TYPE_SQL),
    (feed.geocoded_point_coordinates_at, feed_sql.GEOCODED_POINT_COORDINATES_SQL),
    (feed.normalize_feed_rows_at, feed_sql.NORMALIZE_FEED_ROWS_SQL),
    (feed.feed_load_violations_at, feed_sql.FEED_LOAD_VIOLATIONS_SQL),
    (quality.feed_quality_profile_at, feed_sql.FEED_QUALITY_PROFILE_SQL),
    (quality.duplicate_key_conflicts_at, feed_sql.DUPLICATE_KEY_CONFLICTS_SQL),
    (history.load_summary_per_file_at, feed_sql.LOAD_SUMMARY_PER_FILE_SQL),
    (history.vehicle_change_log_at, feed_sql.VEHICLE_CHANGE_LOG_SQL),
    (history.registration_history_at, feed_sql.REGISTRATION_HISTORY_SQL),
    (history.replayed_table_at, feed_sql.BULK_HISTORY_REPLAY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_feed_job_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same_rows(job(spark, root), duckdb_rows(root, sql))
