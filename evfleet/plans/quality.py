"""Data-quality checks on landed feeds and on the stored table.

Feed checks find what a load would trip over (copies, malformed keys,
layout drift, late documents, repeated keys, unparseable values); table
checks find what earlier loads let through (spelling variants, conflicting
places, keyless rows appended again and again, vehicles no feed mentions).
Every check aggregates map-side first and collects only bounded lists
(the distinct spellings of one value, the counties of one city).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from evfleet.functions.text import is_blank, strip_unicode
from evfleet.operators.ordering import overtaken
from evfleet.plans.feed import checked_entries
from evfleet.schema import SOURCE_FIELDS, UPDATE_COLUMNS
from evfleet.sources.header import (
    EXTRACT_RAW_FIELDS_SQL,
    RESOLVE_FEED_HEADER_SQL,
    cells_to_fields,
    extract_raw_fields,
    header_positions,
    landed_entries,
    resolve_feed_header,
)
from evfleet.sources.tables import read_table

# Unicode white space (Python's str.strip() set) as a regular-expression
# class, for the plain-SQL statements below.
_SQL_SPACE = r"[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


# ----------------------------------------------------------- feed checks


def landing_duplicates(feed_rows: DataFrame) -> DataFrame:
    """(file_id, ord) pairs landed more than once, and whether copies agree."""
    g = feed_rows.groupBy("file_id", "ord").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count("cells").alias("_present"),
        F.min("cells").alias("_lo"),
        F.max("cells").alias("_hi"),
    )
    identical = (F.col("_present") == 0) | (
        (F.col("_present") == F.col("copies")) & F.col("_lo").eqNullSafe(F.col("_hi"))
    )
    return g.filter(F.col("copies") >= 2).select("file_id", "ord", "copies", identical.alias("identical"))


def landing_duplicates_at(spark: SparkSession, root: str) -> DataFrame:
    return landing_duplicates(_t(spark, root, "feed_rows"))


LANDING_DUPLICATES_SQL = """
SELECT file_id, ord, COUNT(*) AS copies,
       (COUNT(cells) = 0 OR (COUNT(cells) = COUNT(*) AND COUNT(DISTINCT cells) = 1)) AS identical
FROM feed_rows GROUP BY file_id, ord HAVING COUNT(*) >= 2
"""


def row_copies_disagree(arrivals: DataFrame) -> DataFrame:
    """Entries that arrived with different cells, and the positions that differ.

    Equal copies are counted first, so an entry that arrives again and again
    stays one row. A position differs unless every version has it with the
    same value; NULL is a value of its own there.
    """
    entry = ["file_id", "ord"]
    versions = arrivals.groupBy(*entry, "cells").agg(F.count("*").alias("copies"))
    apart = versions.groupBy(*entry).agg(
        F.sum("copies").alias("copies"), F.count("*").alias("versions")
    ).filter("versions > 1")
    cells = versions.select(*entry, F.posexplode("cells").alias("position", "value"))
    places = cells.join(apart.select(*entry, "versions"), entry).groupBy(*entry, "versions", "position").agg(
        F.count("*").alias("_having"),
        F.count("value").alias("_filled"),
        (F.min("value") == F.max("value")).alias("_same"),
    )
    same = (F.col("_having") == F.col("versions")) & (
        (F.col("_filled") == 0) | ((F.col("_filled") == F.col("versions")) & F.col("_same"))
    )
    differing = places.filter(~same).groupBy(*entry).agg(F.sort_array(F.collect_list("position")).alias("positions"))
    return apart.join(differing, entry, "left").select(
        *entry, "copies", "versions", F.coalesce("positions", F.array().cast("array<int>")).alias("positions")
    )


def row_copies_disagree_at(spark: SparkSession, root: str) -> DataFrame:
    return row_copies_disagree(_t(spark, root, "feed_arrivals"))


def malformed_vehicle_ids(raw: DataFrame, registrations: DataFrame) -> DataFrame:
    """Entries whose raw key is not plain ASCII digits, each once.

    ``raw`` may hold landing copies: they are dropped only after the malformed
    keys are picked out, so the well-formed entries are never shuffled.
    trimmed_matches_stored: the key without surrounding white space equals
    a stored key. Only distinct stored keys that match are joined, so entries
    never multiply, even if stored keys repeat.
    """
    picked = raw.filter(
        F.col("dol_vehicle_id").isNotNull() & ~F.col("dol_vehicle_id").rlike(r"^[0-9]+\z")
    ).select("file_id", "ord", F.col("dol_vehicle_id").alias("raw_value"))
    bad = landed_entries(picked)
    bad = bad.withColumn("_trimmed", strip_unicode(F.col("raw_value")))
    stored = registrations.select(F.col("dol_vehicle_id").alias("_key")).filter(F.col("_key").isNotNull())
    matching = stored.join(bad.select("_trimmed"), F.col("_key") == F.col("_trimmed"), "left_semi").distinct()
    return bad.join(matching, F.col("_trimmed") == F.col("_key"), "left").select(
        "file_id", "ord", "raw_value", F.col("_key").isNotNull().alias("trimmed_matches_stored")
    )


def malformed_vehicle_ids_at(spark: SparkSession, root: str) -> DataFrame:
    raw = cells_to_fields(_t(spark, root, "feed_rows"), header_positions(_t(spark, root, "feed_files")))
    return malformed_vehicle_ids(raw, _t(spark, root, "registrations"))


def stale_registrations(registrations: DataFrame, raw: DataFrame) -> DataFrame:
    """Stored keyed rows that no landed entry mentions (exact raw text)."""
    seen = raw.select(F.col("dol_vehicle_id").alias("_key")).filter(F.col("_key").isNotNull())
    stored = registrations.filter(F.col("dol_vehicle_id").isNotNull())
    return stored.join(seen, F.col("dol_vehicle_id") == F.col("_key"), "left_anti").select(
        "id", "dol_vehicle_id", "created_at"
    )


def stale_registrations_at(spark: SparkSession, root: str) -> DataFrame:
    raw = extract_raw_fields(_t(spark, root, "feed_files"), _t(spark, root, "feed_rows"))
    return stale_registrations(_t(spark, root, "registrations"), raw)


def feed_quality_profile(feed_files: DataFrame, checked: DataFrame) -> DataFrame:
    """Per document and source field: entries, missing, blank, unparsed.

    One aggregate per document (48 counters), unpivoted afterwards, so the
    entries are never exploded 16-fold before the shuffle.
    """
    cleaned = {
        "model_year": F.col("model_year"),
        "electric_range": F.col("electric_range"),
        "base_msrp": F.col("base_msrp"),
        "geocoded_column": F.col("latitude"),
    }
    aggs = [F.count(F.lit(1)).alias("entries")]
    for f in SOURCE_FIELDS:
        raw = F.col("raw")[f]
        aggs.append(F.count(F.when(raw.isNull(), 1)).alias(f"missing_{f}"))
        aggs.append(F.count(F.when(is_blank(raw), 1)).alias(f"blank_{f}"))
        if f in cleaned:
            unparsed = raw.isNotNull() & ~is_blank(raw) & cleaned[f].isNull()
            aggs.append(F.count(F.when(unparsed, 1)).alias(f"unparsed_{f}"))
    per_doc = checked.groupBy("file_id").agg(*aggs)
    docs = feed_files.select("file_id").join(per_doc, "file_id", "left")
    rows = F.array(
        *[
            F.struct(
                F.lit(f).alias("field"),
                F.col(f"missing_{f}").alias("missing"),
                F.col(f"blank_{f}").alias("blank"),
                (F.col(f"unparsed_{f}") if f in cleaned else F.lit(0)).alias("unparsed"),
            )
            for f in SOURCE_FIELDS
        ]
    )
    out = docs.select("file_id", F.coalesce("entries", F.lit(0)).alias("entries"), F.inline(rows))
    return out.select(
        "file_id",
        "field",
        F.col("entries").cast("long"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("missing", "blank", "unparsed")],
    )


def feed_quality_profile_at(spark: SparkSession, root: str) -> DataFrame:
    files = _t(spark, root, "feed_files")
    return feed_quality_profile(files, checked_entries(files, _t(spark, root, "feed_rows")))


def duplicate_key_conflicts(checked: DataFrame) -> DataFrame:
    """Keys repeated inside one document and the fields the repeats disagree on.

    A field disagrees when its minimum and maximum differ or when only some
    repeats are NULL: constant-size state per field, so even a key holding
    a large share of a document combines map-side.
    """
    keyed = checked.filter(F.col("dol_vehicle_id").isNotNull())
    aggs = [F.count(F.lit(1)).alias("entries"), F.max("ord").alias("kept_ord")]
    for c in UPDATE_COLUMNS:
        aggs += [F.min(c).alias(f"lo_{c}"), F.max(c).alias(f"hi_{c}"), F.count(c).alias(f"n_{c}")]
    g = keyed.groupBy("file_id", "dol_vehicle_id").agg(*aggs).filter(F.col("entries") >= 2)
    differs = F.array(
        *[
            F.when(
                ~F.col(f"lo_{c}").eqNullSafe(F.col(f"hi_{c}"))
                | ((F.col(f"n_{c}") > 0) & (F.col(f"n_{c}") < F.col("entries"))),
                F.lit(c),
            )
            for c in UPDATE_COLUMNS
        ]
    )
    return g.select(
        "file_id",
        "dol_vehicle_id",
        "entries",
        "kept_ord",
        F.array_sort(F.filter(differs, lambda x: x.isNotNull())).alias("differing_fields"),
    )


def duplicate_key_conflicts_at(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_key_conflicts(
        checked_entries(_t(spark, root, "feed_files"), _t(spark, root, "feed_rows"))
    )


def header_drift(feed_files: DataFrame) -> DataFrame:
    """How each document's layout differs from the previous document's.

    Per source field: 'missing', 'added' or 'moved' against the previous
    document in fetch order; per document: 'unknown' for each visible field
    name outside the 16 that is not metadata (':' prefix). The window is
    per field over the document headers (one row per document).
    """
    positions = resolve_feed_header(feed_files).join(
        feed_files.select("file_id", "fetched_at"), "file_id"
    )
    w = Window.partitionBy("field").orderBy("fetched_at", "file_id")
    with_prev = positions.select(
        "file_id",
        "field",
        "position",
        F.lag("position").over(w).alias("previous_position"),
        (F.row_number().over(w) > 1).alias("_has_prev"),
    )
    status = (
        F.when(F.col("position").isNull() & F.col("previous_position").isNotNull(), "missing")
        .when(F.col("position").isNotNull() & F.col("previous_position").isNull(), "added")
        .when(F.col("position") != F.col("previous_position"), "moved")
    )
    known = with_prev.filter(F.col("_has_prev")).select(
        "file_id", "field", status.alias("status"), "position", "previous_position"
    ).filter(F.col("status").isNotNull())
    descriptors = feed_files.select("file_id", F.posexplode("columns").alias("pos", "d"))
    hidden = F.coalesce(F.col("d.flags") == F.array(F.lit("hidden")), F.lit(False))
    unknown = (
        descriptors.filter(
            F.col("d.fieldName").isNotNull()
            & ~hidden
            & ~F.col("d.fieldName").isin(*SOURCE_FIELDS)
            & ~F.col("d.fieldName").startswith(":")
        )
        .groupBy("file_id", F.col("d.fieldName").alias("field"))
        .agg(F.max("pos").cast("int").alias("position"))
        .select(
            "file_id",
            "field",
            F.lit("unknown").alias("status"),
            "position",
            F.lit(None).cast("int").alias("previous_position"),
        )
    )
    return known.unionByName(unknown)


def header_drift_at(spark: SparkSession, root: str) -> DataFrame:
    return header_drift(_t(spark, root, "feed_files"))


def late_landed_documents(feed_files: DataFrame) -> DataFrame:
    """Documents that landed after a document fetched later than them.

    ``overtaken_by`` counts the documents later in (fetched_at, file_id) order
    that landed earlier; equal landing times do not count. A document may even
    have landed before its own fetch time. The two orders are compared range
    by range, so no pairs of documents are built.
    """
    docs = feed_files.select("file_id", "fetched_at", "landed_at")
    fetched = ["fetched_at", "file_id"]
    delay = F.floor((F.unix_micros("landed_at") - F.unix_micros("fetched_at")) / F.lit(1_000_000)).cast("long")
    return overtaken(docs, fetched, ["landed_at", *fetched]).filter("overtaken_by > 0").select(
        "file_id", "overtaken_by", delay.alias("delay_seconds")
    )


def late_landed_documents_at(spark: SparkSession, root: str) -> DataFrame:
    return late_landed_documents(_t(spark, root, "feed_files"))


LATE_LANDED_DOCUMENTS_SQL = """
SELECT d.file_id, COUNT(*) AS overtaken_by,
       FLOOR((epoch_us(d.landed_at) - epoch_us(d.fetched_at)) / 1000000)::BIGINT AS delay_seconds
FROM feed_files d JOIN feed_files b
  ON (b.fetched_at > d.fetched_at OR (b.fetched_at = d.fetched_at AND b.file_id > d.file_id))
 AND b.landed_at < d.landed_at
GROUP BY d.file_id, d.landed_at, d.fetched_at
"""

# ---------------------------------------------------------- table checks

SPELLING_FIELDS = ("county", "city", "state", "make", "model", "electric_utility")


def spelling_variants(registrations: DataFrame, fields=SPELLING_FIELDS) -> DataFrame:
    """Values of each field that differ only in case or surrounding space.

    Canonical form: stripped of Unicode white space, then upper-cased.
    One row per (field, canonical) with two or more distinct stored values.
    """
    pairs = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in fields])
    values = registrations.select(F.inline(pairs)).filter(F.col("value").isNotNull())
    per_value = values.groupBy("field", "value").agg(F.count(F.lit(1)).alias("n"))
    canon = F.upper(strip_unicode(F.col("value")))
    grouped = per_value.groupBy("field", canon.alias("canonical")).agg(
        F.sort_array(F.collect_list("value")).alias("spellings"),
        F.sum("n").alias("rows"),
    )
    return grouped.filter(F.size("spellings") >= 2)


def spelling_variants_all_fields_at(spark: SparkSession, root: str) -> DataFrame:
    return spelling_variants(_t(spark, root, "registrations"))


def make_spelling_variants_at(spark: SparkSession, root: str) -> DataFrame:
    v = spelling_variants(_t(spark, root, "registrations"), ("make",))
    return v.select(F.col("canonical").alias("canonical_make"), "spellings", F.col("rows").alias("vehicles"))


def _spelling_sql(field: str) -> str:
    return f"""
SELECT '{field}' AS field,
       upper(regexp_replace({field}, '^{_SQL_SPACE}+|{_SQL_SPACE}+$', '', 'g')) AS canonical,
       list_sort(list(DISTINCT {field})) AS spellings, COUNT(*) AS rows
FROM registrations WHERE {field} IS NOT NULL GROUP BY 2 HAVING COUNT(DISTINCT {field}) >= 2
"""


SPELLING_VARIANTS_ALL_FIELDS_SQL = " UNION ALL ".join(_spelling_sql(f) for f in SPELLING_FIELDS)
MAKE_SPELLING_VARIANTS_SQL = (
    "SELECT canonical AS canonical_make, spellings, rows AS vehicles FROM ("
    + _spelling_sql("make")
    + ")"
)


def city_county_conflicts(registrations: DataFrame) -> DataFrame:
    """Cities stored with two or more distinct counties."""
    base = registrations.filter(F.col("city").isNotNull() & F.col("county").isNotNull())
    pairs = base.groupBy("city", "county").agg(F.count(F.lit(1)).alias("n"))
    g = pairs.groupBy("city").agg(
        F.sort_array(F.collect_list("county")).alias("counties"),
        F.sum("n").alias("rows"),
        F.max("n").alias("_top"),
    )
    return g.filter(F.size("counties") >= 2).select(
        "city", "counties", "rows", (F.col("_top") / F.col("rows")).cast("double").alias("main_share")
    )


def city_county_conflicts_at(spark: SparkSession, root: str) -> DataFrame:
    return city_county_conflicts(_t(spark, root, "registrations"))


CITY_COUNTY_CONFLICTS_SQL = """
WITH p AS (SELECT city, county, COUNT(*) AS n FROM registrations
           WHERE city IS NOT NULL AND county IS NOT NULL GROUP BY city, county)
SELECT city, list_sort(list(county)) AS counties, SUM(n) AS rows,
       MAX(n)::DOUBLE / SUM(n) AS main_share
FROM p GROUP BY city HAVING COUNT(*) >= 2
"""


def vin_prefix_conflicts(registrations: DataFrame) -> DataFrame:
    """VIN prefixes stored with two or more distinct (make, model) pairs."""
    base = registrations.filter(
        F.col("vin_1_10").isNotNull() & F.col("make").isNotNull() & F.col("model").isNotNull()
    )
    pairs = base.groupBy("vin_1_10", "make", "model").agg(F.count(F.lit(1)).alias("n"))
    g = pairs.groupBy("vin_1_10").agg(F.count(F.lit(1)).alias("pairs"), F.sum("n").alias("rows"))
    return g.filter(F.col("pairs") >= 2)


def vin_prefix_conflicts_at(spark: SparkSession, root: str) -> DataFrame:
    return vin_prefix_conflicts(_t(spark, root, "registrations"))


VIN_PREFIX_CONFLICTS_SQL = """
SELECT vin_1_10, COUNT(DISTINCT (make, model)) AS pairs, COUNT(*) AS rows
FROM registrations WHERE vin_1_10 IS NOT NULL AND make IS NOT NULL AND model IS NOT NULL
GROUP BY vin_1_10 HAVING COUNT(DISTINCT (make, model)) >= 2
"""


def zip_coordinate_conflicts(registrations: DataFrame) -> DataFrame:
    """ZIP codes whose located rows carry two or more distinct points."""
    base = registrations.filter(
        F.col("zip_code").isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    )
    points = base.groupBy("zip_code", "latitude", "longitude").agg(F.count(F.lit(1)).alias("n"))
    g = points.groupBy("zip_code").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.sum("n").alias("located_rows"),
        (F.max("latitude") - F.min("latitude")).alias("latitude_span"),
        (F.max("longitude") - F.min("longitude")).alias("longitude_span"),
    )
    return g.filter(F.col("pairs") >= 2)


def zip_coordinate_conflicts_at(spark: SparkSession, root: str) -> DataFrame:
    return zip_coordinate_conflicts(_t(spark, root, "registrations"))


ZIP_COORDINATE_CONFLICTS_SQL = """
SELECT zip_code, COUNT(DISTINCT (latitude, longitude)) AS pairs, COUNT(*) AS located_rows,
       (MAX(latitude) - MIN(latitude))::DECIMAL(10,6) AS latitude_span,
       (MAX(longitude) - MIN(longitude))::DECIMAL(10,6) AS longitude_span
FROM registrations
WHERE zip_code IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
GROUP BY zip_code HAVING COUNT(DISTINCT (latitude, longitude)) >= 2
"""


def null_key_reappends(registrations: DataFrame) -> DataFrame:
    """Keyless rows whose 16 loaded values repeat (NULL equals NULL)."""
    keyless = registrations.filter(F.col("dol_vehicle_id").isNull())
    g = keyless.groupBy(*UPDATE_COLUMNS).agg(
        F.min("id").alias("first_id"),
        F.count(F.lit(1)).alias("copies"),
        F.min("created_at").alias("first_created_at"),
        F.max("created_at").alias("last_created_at"),
    )
    return g.filter(F.col("copies") >= 2).select(
        "first_id", "copies", "first_created_at", "last_created_at"
    )


def null_key_reappends_at(spark: SparkSession, root: str) -> DataFrame:
    return null_key_reappends(_t(spark, root, "registrations"))


NULL_KEY_REAPPENDS_SQL = (
    "SELECT MIN(id) AS first_id, COUNT(*) AS copies, MIN(created_at) AS first_created_at, "
    "MAX(created_at) AS last_created_at FROM registrations WHERE dol_vehicle_id IS NULL GROUP BY "
    + ", ".join(UPDATE_COLUMNS)
    + " HAVING COUNT(*) >= 2"
)


def _with_raw(template: str) -> str:
    """Put the raw-field extraction SQL where ``{raw}`` stands."""
    return template.replace("{raw}", EXTRACT_RAW_FIELDS_SQL)


STALE_REGISTRATIONS_SQL = _with_raw("""
WITH raw AS ({raw})
SELECT r.id, r.dol_vehicle_id, r.created_at FROM registrations r
WHERE r.dol_vehicle_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM raw WHERE raw.dol_vehicle_id = r.dol_vehicle_id)
""")

MALFORMED_VEHICLE_IDS_SQL = _with_raw("""
WITH raw AS ({raw})
SELECT raw.file_id, raw.ord, raw.dol_vehicle_id AS raw_value,
       EXISTS (SELECT 1 FROM registrations r WHERE r.dol_vehicle_id =
         regexp_replace(raw.dol_vehicle_id, '^""" + _SQL_SPACE + "+|" + _SQL_SPACE + """+$', '', 'g'))
         AS trimmed_matches_stored
FROM raw WHERE raw.dol_vehicle_id IS NOT NULL AND NOT regexp_full_match(raw.dol_vehicle_id, '[0-9]+')
""")

_SOURCE_FIELD_LIST = ", ".join(f"'{f}'" for f in SOURCE_FIELDS)

HEADER_DRIFT_SQL = (
    "WITH h AS ("
    + RESOLVE_FEED_HEADER_SQL
    + """), p AS (
  SELECT h.file_id, h.field, h.position,
         LAG(h.position) OVER (PARTITION BY h.field ORDER BY f.fetched_at, f.file_id) AS previous_position,
         ROW_NUMBER() OVER (PARTITION BY h.field ORDER BY f.fetched_at, f.file_id) AS rn
  FROM h JOIN feed_files f ON f.file_id = h.file_id
), known AS (
  SELECT file_id, field,
         CASE WHEN position IS NULL AND previous_position IS NOT NULL THEN 'missing'
              WHEN position IS NOT NULL AND previous_position IS NULL THEN 'added'
              WHEN position <> previous_position THEN 'moved' END AS status,
         position, previous_position
  FROM p WHERE rn > 1
), d AS (
  SELECT file_id, UNNEST(columns) AS c, UNNEST(range(len(columns))) AS pos FROM feed_files
)
SELECT * FROM known WHERE status IS NOT NULL
UNION ALL
SELECT file_id, c.fieldName AS field, 'unknown' AS status, MAX(pos)::INTEGER AS position,
       NULL::INTEGER AS previous_position
FROM d
WHERE c.fieldName IS NOT NULL AND NOT coalesce(c.flags = ['hidden'], false)
  AND c.fieldName NOT IN ("""
    + _SOURCE_FIELD_LIST
    + """) AND NOT starts_with(c.fieldName, ':')
GROUP BY file_id, c.fieldName
"""
)
