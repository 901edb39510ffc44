"""Resolve each feed document's header and pull named fields from its rows.

A document lists column descriptors in position order; cell i of every row
belongs to descriptor i, metadata descriptors included. A field is found by
name: the last descriptor whose fieldName matches exactly and whose flags
are not exactly ['hidden']. Descriptors without a fieldName still take a
position. Field order, extra fields and missing fields vary per document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evfleet.schema import SOURCE_FIELDS
from evfleet.sources.tables import read_table


def is_visible(descriptor: Column) -> Column:
    """A descriptor with a fieldName whose flags are not exactly ['hidden']."""
    hidden = F.coalesce(descriptor["flags"] == F.array(F.lit("hidden")), F.lit(False))
    return descriptor["fieldName"].isNotNull() & ~hidden


def field_position(columns: Column, field: str) -> Column:
    """0-based position of ``field`` in a descriptor array, NULL if absent."""
    hits = F.transform(
        columns,
        lambda d, i: F.when((d["fieldName"] == F.lit(field)) & is_visible(d), i),
    )
    return F.array_max(hits).cast("int")


def header_positions(feed_files: DataFrame, fields=SOURCE_FIELDS) -> DataFrame:
    """One row per document: file_id and a ``pos_<field>`` column per field."""
    return feed_files.select(
        "file_id",
        *[field_position(F.col("columns"), f).alias(f"pos_{f}") for f in fields],
    )


def resolve_feed_header(feed_files: DataFrame, fields=SOURCE_FIELDS) -> DataFrame:
    """Long form of the header map: (file_id, field, position)."""
    pairs = F.array(
        *[
            F.struct(F.lit(f).alias("field"), field_position(F.col("columns"), f).alias("position"))
            for f in fields
        ]
    )
    return feed_files.select("file_id", F.inline(pairs))


def landed_entries(feed_rows: DataFrame) -> DataFrame:
    """Distinct (file_id, ord) entries: a row landed twice counts once.

    Copies of one entry are identical, so any copy may stand for it.
    """
    return feed_rows.dropDuplicates(["file_id", "ord"])


def cells_to_fields(entries: DataFrame, positions: DataFrame, id_col: str = "file_id") -> DataFrame:
    """Pick the 16 source fields out of positional ``cells``.

    A missing position, a short entry, a NULL cell or a NULL entry all give
    NULL; values are kept verbatim. ``positions`` has one row per document,
    so Spark broadcasts it when its size estimate is below the broadcast
    threshold and shuffles it otherwise.
    """
    joined = entries.join(positions, id_col, "left")
    return joined.select(
        id_col,
        "ord",
        *[F.get(F.col("cells"), F.col(f"pos_{f}")).alias(f) for f in SOURCE_FIELDS],
    )


def extract_raw_fields(feed_files: DataFrame, feed_rows: DataFrame) -> DataFrame:
    """One row of the 16 raw text fields per distinct feed entry.

    Fields are picked before copies are dropped: the pick is map-side (the
    header is broadcast), and the shuffle that drops copies then moves only
    the 16 fields instead of every cell of the entry (metadata cells
    included). Copies are identical, so which one survives does not matter.
    """
    return landed_entries(cells_to_fields(feed_rows, header_positions(feed_files)))


# The header map in plain SQL over ``feed_files`` (positions are 0-based).
RESOLVE_FEED_HEADER_SQL = """
WITH wanted AS (
  SELECT file_id, UNNEST(['vin_1_10', 'county', 'city', 'state', 'zip_code', 'model_year',
    'make', 'model', 'ev_type', 'cafv_type', 'electric_range', 'base_msrp',
    'legislative_district', 'dol_vehicle_id', 'geocoded_column', 'electric_utility']) AS field
  FROM feed_files
), d AS (SELECT file_id, UNNEST(columns) AS c, UNNEST(range(len(columns))) AS pos FROM feed_files)
SELECT w.file_id, w.field, MAX(d.pos)::INTEGER AS position
FROM wanted w
LEFT JOIN d ON d.file_id = w.file_id AND d.c.fieldName = w.field
  AND NOT coalesce(d.c.flags = ['hidden'], false)
GROUP BY w.file_id, w.field
"""

# Raw fields in plain SQL over ``feed_files`` and ``feed_rows``.
EXTRACT_RAW_FIELDS_SQL = (
    "WITH h AS ("
    + RESOLVE_FEED_HEADER_SQL
    + """), p AS (
  SELECT * FROM h PIVOT (first(position) FOR field IN ('vin_1_10', 'county', 'city', 'state',
    'zip_code', 'model_year', 'make', 'model', 'ev_type', 'cafv_type', 'electric_range',
    'base_msrp', 'legislative_district', 'dol_vehicle_id', 'geocoded_column', 'electric_utility'))
), e AS (SELECT DISTINCT ON (file_id, ord) file_id, ord, cells FROM feed_rows)
SELECT e.file_id, e.ord,
  e.cells[p.vin_1_10 + 1] AS vin_1_10, e.cells[p.county + 1] AS county,
  e.cells[p.city + 1] AS city, e.cells[p.state + 1] AS state,
  e.cells[p.zip_code + 1] AS zip_code, e.cells[p.model_year + 1] AS model_year,
  e.cells[p.make + 1] AS make, e.cells[p.model + 1] AS model,
  e.cells[p.ev_type + 1] AS ev_type, e.cells[p.cafv_type + 1] AS cafv_type,
  e.cells[p.electric_range + 1] AS electric_range, e.cells[p.base_msrp + 1] AS base_msrp,
  e.cells[p.legislative_district + 1] AS legislative_district,
  e.cells[p.dol_vehicle_id + 1] AS dol_vehicle_id,
  e.cells[p.geocoded_column + 1] AS geocoded_column,
  e.cells[p.electric_utility + 1] AS electric_utility
FROM e LEFT JOIN p ON p.file_id = e.file_id
"""
)


def resolve_feed_header_at(spark: SparkSession, root: str) -> DataFrame:
    """The header map of every landed document under ``root``."""
    return resolve_feed_header(read_table(spark, root, "feed_files"))


def extract_raw_fields_at(spark: SparkSession, root: str) -> DataFrame:
    """The 16 raw fields of every distinct landed entry under ``root``."""
    return extract_raw_fields(read_table(spark, root, "feed_files"), read_table(spark, root, "feed_rows"))
