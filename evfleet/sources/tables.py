"""Read the landed Parquet tables with their declared schemas."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from evfleet.schema import TABLE_SCHEMAS


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` (one Parquet file or folder) under ``root``."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table, never inferring types.

    The project's own tables are read with their declared schema so that a
    drifting file fails loudly instead of changing column types.
    """
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for written intermediate tables.

    It is the checkpoint folder the session names (``spark.checkpoint.dir``
    or ``SparkContext.setCheckpointDir``); every executor can read it, so
    tables written there survive the loss of any executor.
    """
    sc = spark.sparkContext
    base = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise ValueError(
            "no shared folder: set spark.checkpoint.dir or call "
            "SparkContext.setCheckpointDir before running this job"
        )
    return base


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared folder for one job run."""
    return f"{shared_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"
