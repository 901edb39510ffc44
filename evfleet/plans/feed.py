"""Normalize landed feed entries and find the values the table refuses.

Every entry becomes the typed 17-column record; no entry is dropped. A
value that cannot be parsed becomes NULL. A value that parses but does not
fit its stored column (an integer beyond 32 bits, a price of 10^10 or more,
a coordinate of 1000 or more) or a vehicle type other than the two labels
is a violation, and one violation rejects its document's whole load.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evfleet.functions.ev_type import canonical_ev_type, ev_type_in_domain
from evfleet.functions.numbers import PRICE, fit_decimal, fit_int32, numeric_text, price_text, read_decimal, read_integer
from evfleet.functions.points import COORDINATE, fit_point, point_texts, read_point
from evfleet.schema import RECORD_COLUMNS, SOURCE_FIELDS, TEXT_FIELDS
from evfleet.sources.header import EXTRACT_RAW_FIELDS_SQL, extract_raw_fields
from evfleet.sources.tables import read_table

# Violation flags kept beside the normalized values: (flag, field, reason).
VIOLATION_FLAGS = (
    ("model_year_over", "model_year", "overflow"),
    ("electric_range_over", "electric_range", "overflow"),
    ("base_msrp_over", "base_msrp", "overflow"),
    ("geocoded_column_over", "geocoded_column", "overflow"),
    ("ev_type_bad", "ev_type", "domain"),
)


def check_raw_fields(raw: DataFrame, id_col: str = "file_id") -> DataFrame:
    """Raw fields -> raw struct, normalized values and violation flags.

    Output: ``id_col``, ord, ``raw`` (the 16 raw texts), the 17 record
    columns, and the boolean flags of ``VIOLATION_FLAGS``.
    """
    usable, lon, lat = point_texts(F.col("geocoded_column"), F.col("_point"))
    texts = {
        "year": numeric_text(F.col("model_year")),
        "range": numeric_text(F.col("electric_range")),
        "price": price_text(F.col("base_msrp")),
        "lon": lon,
        "lat": lat,
    }
    numbers = {
        "year": read_integer(F.col("_year")),
        "range": read_integer(F.col("_range")),
        "price": read_decimal(F.col("_price"), PRICE[0]),
        "lon": read_decimal(F.col("_lon"), COORDINATE[0]),
        "lat": read_decimal(F.col("_lat"), COORDINATE[0]),
    }
    # What later steps use several times is a column first, so that it is worked out once for each entry.
    raw = (
        raw.withColumn("_point", read_point(F.col("geocoded_column")))
        .withColumns({"_usable": usable, "_type": canonical_ev_type(F.col("ev_type"))} | {f"_{n}": t for n, t in texts.items()})
        .withColumns({f"_{n}_{part}": c for n, pair in numbers.items() for part, c in zip(("parses", "number"), pair)})
    )
    read = {n: (F.col(f"_{n}_parses"), F.col(f"_{n}_number")) for n in numbers}
    model_year, model_year_over = fit_int32(*read["year"])
    electric_range, electric_range_over = fit_int32(*read["range"])
    base_msrp, base_msrp_over = fit_decimal(*read["price"], *PRICE)
    latitude, longitude, point_over = fit_point(F.col("_usable"), read["lon"], read["lat"])
    ev_type = F.col("_type")
    values = {f: F.col(f) for f in TEXT_FIELDS}
    values.update(
        latitude=latitude,
        longitude=longitude,
        model_year=model_year,
        ev_type=ev_type,
        electric_range=electric_range,
        base_msrp=base_msrp,
    )
    return raw.select(
        id_col,
        "ord",
        F.struct(*[F.col(f) for f in SOURCE_FIELDS]).alias("raw"),
        *[values[c].alias(c) for c in RECORD_COLUMNS],
        model_year_over.alias("model_year_over"),
        electric_range_over.alias("electric_range_over"),
        base_msrp_over.alias("base_msrp_over"),
        point_over.alias("geocoded_column_over"),
        (~ev_type_in_domain(ev_type)).alias("ev_type_bad"),
    )


def checked_entries(feed_files: DataFrame, feed_rows: DataFrame) -> DataFrame:
    """Every distinct feed entry, normalized, with its violation flags."""
    return check_raw_fields(extract_raw_fields(feed_files, feed_rows))


def _feed(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, "feed_files"), read_table(spark, root, "feed_rows")


def checked_entries_at(spark: SparkSession, root: str) -> DataFrame:
    return checked_entries(*_feed(spark, root))


# ------------------------------------------------------------ cleaned views


def normalize_feed_rows(checked: DataFrame, id_col: str = "file_id") -> DataFrame:
    """The typed 17-column record of every entry; out-of-range values NULL."""
    return checked.select(id_col, "ord", *RECORD_COLUMNS)


def normalize_feed_rows_at(spark: SparkSession, root: str) -> DataFrame:
    return normalize_feed_rows(checked_entries_at(spark, root))


def clean_integer_fields_at(spark: SparkSession, root: str) -> DataFrame:
    """model_year and electric_range parsed; out_of_range for either field."""
    c = checked_entries_at(spark, root)
    return c.select(
        "file_id",
        "ord",
        "model_year",
        "electric_range",
        (F.col("model_year_over") | F.col("electric_range_over")).alias("out_of_range"),
    )


def clean_base_msrp_at(spark: SparkSession, root: str) -> DataFrame:
    """base_msrp parsed to cents, with its out_of_range flag."""
    c = checked_entries_at(spark, root)
    return c.select("file_id", "ord", "base_msrp", F.col("base_msrp_over").alias("out_of_range"))


def canonical_ev_type_at(spark: SparkSession, root: str) -> DataFrame:
    """Canonical vehicle type and whether the table accepts it."""
    c = checked_entries_at(spark, root)
    return c.select("file_id", "ord", "ev_type", (~F.col("ev_type_bad")).alias("in_domain"))


def geocoded_point_coordinates_at(spark: SparkSession, root: str) -> DataFrame:
    """Latitude and longitude decoded from the point cell."""
    c = checked_entries_at(spark, root)
    return c.select(
        "file_id",
        "ord",
        "latitude",
        "longitude",
        F.col("geocoded_column_over").alias("out_of_range"),
    )


# --------------------------------------------------------------- violations


def load_violations(checked: DataFrame, id_col: str = "file_id") -> DataFrame:
    """One row per (entry, field) value that the stored table refuses.

    Every entry is checked, also one that a later entry with the same key
    would overwrite. Output: ``id_col``, ord, field, reason, raw_value.
    """
    items = F.array(
        *[
            F.struct(
                F.col(flag).alias("hit"),
                F.lit(field).alias("field"),
                F.lit(reason).alias("reason"),
                F.col("raw")[field].alias("raw_value"),
            )
            for flag, field, reason in VIOLATION_FLAGS
        ]
    )
    hits = F.filter(items, lambda v: F.coalesce(v["hit"], F.lit(False)))
    return checked.select(id_col, "ord", F.inline(hits)).drop("hit")


def feed_load_violations_at(spark: SparkSession, root: str) -> DataFrame:
    return load_violations(checked_entries_at(spark, root))


def violations_per_document(checked: DataFrame, id_col: str = "file_id") -> DataFrame:
    """(``id_col``, entries, violations) for every document with entries.

    One pass over the checked entries; counts combine map-side.
    """
    return checked.groupBy(id_col).agg(
        F.count(F.lit(1)).alias("entries"), F.sum(violation_count()).alias("violations")
    )


# ------------------------------------------------------- one entry per key


def violation_count() -> Column:
    """The number of an entry's values that the table refuses."""
    return sum(
        (F.coalesce(F.col(flag), F.lit(False)).cast("long") for flag, _, _ in VIOLATION_FLAGS),
        F.lit(0).cast("long"),
    )


def latest_entries(
    checked: DataFrame, id_col: str = "file_id", columns: Sequence[str] = RECORD_COLUMNS[1:]
) -> DataFrame:
    """Per document, the last entry of each non-NULL key, with its values.

    Keys compare as exact text. Entries with a NULL key all stay, each in
    a group of its own. Output: ``id_col``, ord (of the kept entry),
    first_ord (first entry of the key), repeated_entries, violations (of
    all the group's entries), the key and ``columns``, by default all others
    of the record; only these are shuffled.

    The reduction is one aggregate (``max_by``), so a key holding a large
    share of the entries is combined map-side before the shuffle, and the
    document totals (``document_totals``) come from the same shuffle.
    """
    payload = F.struct(*[F.col(c) for c in columns])
    solo = F.when(F.col("dol_vehicle_id").isNull(), F.col("ord")).alias("_solo")
    reduced = checked.groupBy(id_col, "dol_vehicle_id", solo).agg(
        F.max("ord").alias("ord"),
        F.min("ord").alias("first_ord"),
        F.count(F.lit(1)).alias("repeated_entries"),
        F.sum(violation_count()).alias("violations"),
        F.max_by(payload, F.col("ord")).alias("v"),
    )
    return reduced.select(
        id_col,
        "ord",
        "first_ord",
        "repeated_entries",
        "violations",
        "dol_vehicle_id",
        *[F.col("v")[c].alias(c) for c in columns],
    )


def last_entry_numbers(stored: DataFrame, id_col: str = "file_id") -> DataFrame:
    """Which of the stored entries ``latest_entries`` keeps, by the number that each has, ``_row``.

    Copies of an entry count once. Beside the number there are only the key and
    positions, so no other value of an entry is shuffled, and nothing is sorted.
    """
    single = stored.groupBy(id_col, "dol_vehicle_id", "ord").agg(
        F.min("_row").alias("_row"), F.max(violation_count()).alias("violations")
    )
    solo = F.when(F.col("dol_vehicle_id").isNull(), F.col("ord")).alias("_solo")
    last = single.groupBy(id_col, "dol_vehicle_id", solo).agg(
        F.max_by("_row", "ord").alias("_row"),
        F.max("ord").alias("ord"),
        F.min("ord").alias("first_ord"),
        F.count(F.lit(1)).alias("repeated_entries"),
        F.sum("violations").alias("violations"),
    )
    return last.drop("_solo")


def latest_stored_entries(stored: DataFrame, id_col: str = "file_id") -> DataFrame:
    """The same as ``latest_entries`` of entries that are stored with a number each, ``_row``.

    Those that stay are picked by their number, so whole entries are shuffled
    once and never sorted.
    """
    numbers = ("first_ord", "repeated_entries", "violations")
    last = last_entry_numbers(stored, id_col).select("_row", *numbers)
    return stored.join(last.hint("shuffle_hash"), "_row").select(id_col, "ord", *numbers, *RECORD_COLUMNS)


def document_totals(kept: DataFrame, id_col: str = "file_id") -> DataFrame:
    """(``id_col``, entries, violations) from the output of ``latest_entries`` or ``last_entry_numbers``."""
    return kept.groupBy(id_col).agg(
        F.sum("repeated_entries").alias("entries"), F.sum("violations").alias("violations")
    )


def latest_entry_per_vehicle_at(spark: SparkSession, root: str) -> DataFrame:
    kept = latest_entries(checked_entries_at(spark, root))
    return kept.select("file_id", "ord", "dol_vehicle_id", "repeated_entries")


# The kept entry per vehicle in plain SQL over ``feed_files`` and ``feed_rows``
# (the key is raw text, so no cleaning is involved).
LATEST_ENTRY_PER_VEHICLE_SQL = (
    "WITH raw AS ("
    + EXTRACT_RAW_FIELDS_SQL
    + """)
SELECT file_id, MAX(ord) AS ord, dol_vehicle_id, COUNT(*) AS repeated_entries
FROM raw WHERE dol_vehicle_id IS NOT NULL GROUP BY file_id, dol_vehicle_id
UNION ALL
SELECT file_id, ord, dol_vehicle_id, 1 AS repeated_entries FROM raw WHERE dol_vehicle_id IS NULL
"""
)
