"""Intermediate tables that are computed once and read again."""

from __future__ import annotations

from pyspark.sql import DataFrame

from evfleet.sources.tables import fresh_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as compressed Parquet into the cluster's shared folder and read it back.

    This cuts the lineage like a checkpoint, takes a fraction of its space
    and survives lost executors.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
