"""Timestamp conversions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_wall_clock(c: Column) -> Column:
    """An instant as its UTC wall-clock TIMESTAMP_NTZ, whatever the session zone.

    The table stores load times without a zone; they are the UTC clock
    reading of the document's fetch or landing time.
    """
    seconds = (F.unix_micros(c).cast("decimal(20,0)") / 1_000_000).cast("decimal(18,6)")
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'") + F.make_dt_interval(secs=seconds)
