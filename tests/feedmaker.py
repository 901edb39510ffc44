"""Build small feed tables in memory for load tests."""

from __future__ import annotations

import datetime as dt

from evfleet.schema import FEED_FILES_SCHEMA, FEED_ROWS_SCHEMA


def descriptors(fields):
    return [{"fieldName": f, "flags": None, "dataTypeName": "text", "name": f} for f in fields]


def feed(spark, documents):
    """documents: list of (file_id, fetched_at, fields, rows)."""
    files, rows = [], []
    for file_id, fetched_at, fields, entries in documents:
        files.append((file_id, "u", fetched_at, fetched_at + dt.timedelta(minutes=5), descriptors(fields)))
        for ord_, cells in enumerate(entries):
            rows.append((file_id, ord_, None if cells is None else list(cells)))
    return (
        spark.createDataFrame(files, FEED_FILES_SCHEMA),
        spark.createDataFrame(rows, FEED_ROWS_SCHEMA),
    )
