"""The feed cleaning rules stated in plain SQL (DuckDB dialect).

Each constant computes the same result as the Spark job of the same name
in ``plans.feed`` or ``plans.quality``, over tables named ``feed_files``
and ``feed_rows``; the tests compare the two. The statements are built
from small expression templates so each rule is written once: stripping
Unicode white space, mapping Unicode digits (the same table, built by the
same rule, as ``functions.text``), the integer and decimal grammars,
rounding half away from zero, and the JSON point shape.
"""

from __future__ import annotations

from evfleet.functions.text import _unicode_digit_table, unicode_space
from evfleet.schema import SOURCE_FIELDS
from evfleet.sources.header import EXTRACT_RAW_FIELDS_SQL

_SPACE = "[" + "".join(f"\\x{{{ord(c):x}}}" for c in unicode_space()) + "]"
_DIGITS_FROM, _DIGITS_TO = _unicode_digit_table()
_G = "[0-9]+(_[0-9]+)*"
_INTEGER = f"[+-]?{_G}"
_DECIMAL = f"[+-]?({_G}([.]({_G})?)?|[.]{_G})([eE][+-]?{_G})?"
_BEV = "Battery Electric Vehicle (BEV)"
_PHEV = "Plug-in Hybrid Electric Vehicle (PHEV)"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_SPACE}+|{_SPACE}+$', '', 'g')"


def _ascii(x: str) -> str:
    return f"translate({x}, '{_DIGITS_FROM}', '{_DIGITS_TO}')"


def _blank(x: str) -> str:
    return f"({_strip(x)} = '')"


def _int_text(x: str) -> str:
    return _ascii(_strip(x))


def _int_ok(x: str) -> str:
    return f"coalesce(regexp_full_match({_int_text(x)}, '{_INTEGER}'), false)"


def _int_value(x: str) -> str:
    return f"TRY_CAST(replace({_int_text(x)}, '_', '') AS HUGEINT)"


def _int_fits(x: str) -> str:
    return f"coalesce({_int_value(x)} BETWEEN -2147483648 AND 2147483647, false)"


def _clean_int(x: str) -> str:
    return f"CASE WHEN {_int_ok(x)} AND {_int_fits(x)} THEN {_int_value(x)}::INTEGER END"


def _int_over(x: str) -> str:
    return f"({_int_ok(x)} AND NOT {_int_fits(x)})"


def _decimal(t: str) -> str:
    return f"TRY_CAST(replace({t}, '_', '') AS DECIMAL(38,12))"


def _price_text(x: str) -> str:
    return _ascii(_strip(f"replace({x}, ',', '')"))


def _price_ok(x: str) -> str:
    return f"coalesce(regexp_full_match({_price_text(x)}, '{_DECIMAL}'), false)"


def _price_fits(x: str) -> str:
    return f"coalesce(abs(round({_decimal(_price_text(x))}, 2)) < 10000000000, false)"


def _clean_price(x: str) -> str:
    value = f"round({_decimal(_price_text(x))}, 2)::DECIMAL(12,2)"
    return f"CASE WHEN {_price_ok(x)} AND {_price_fits(x)} THEN {value} END"


def _price_over(x: str) -> str:
    return f"({_price_ok(x)} AND NOT {_price_fits(x)})"


def _ev_type(x: str) -> str:
    s = _strip(x)
    return (
        f"CASE WHEN {x} IS NULL OR {x} = '' THEN NULL "
        f"WHEN starts_with({s}, 'Battery Electric') THEN '{_BEV}' "
        f"WHEN starts_with({s}, 'Plug-in Hybrid') THEN '{_PHEV}' ELSE {s} END"
    )


def _json(x: str) -> str:
    """The text when it is valid JSON, else NULL (JSON functions raise on bad text)."""
    return f"(CASE WHEN coalesce(json_valid({x}), false) THEN {x} END)"


def _coord_text(x: str, i: int) -> str:
    e = f"json_extract({_json(x)}, '$.coordinates[{i}]')"
    as_string = _ascii(_strip(f"json_extract_string({e}, '$')"))
    return (
        f"CASE WHEN json_type({e}) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN {e}::VARCHAR "
        f"WHEN json_type({e}) = 'VARCHAR' THEN {as_string} END"
    )


def _coord_value(x: str, i: int) -> str:
    return f"round({_decimal(_coord_text(x, i))}, 6)"


def _coord_fits(x: str, i: int) -> str:
    return f"coalesce(abs({_coord_value(x, i)}) < 1000, false)"


def _point_ok(x: str) -> str:
    j = _json(x)
    shape = (
        f"coalesce(json_type({j}) = 'OBJECT', false) "
        f"AND coalesce(json_type({j}, '$.coordinates') = 'ARRAY', false) "
        f"AND coalesce(json_array_length({j}, '$.coordinates') = 2, false)"
    )
    numbers = " AND ".join(
        f"coalesce(regexp_full_match({_coord_text(x, i)}, '{_DECIMAL}'), false)" for i in (0, 1)
    )
    return f"({shape} AND {numbers})"


def _point_fits(x: str) -> str:
    return f"({_coord_fits(x, 0)} AND {_coord_fits(x, 1)})"


def _latitude(x: str) -> str:
    return f"CASE WHEN {_point_ok(x)} AND {_point_fits(x)} THEN {_coord_value(x, 1)}::DECIMAL(9,6) END"


def _longitude(x: str) -> str:
    return f"CASE WHEN {_point_ok(x)} AND {_point_fits(x)} THEN {_coord_value(x, 0)}::DECIMAL(9,6) END"


def _point_over(x: str) -> str:
    return f"({_point_ok(x)} AND NOT {_point_fits(x)})"


def _over_raw(select: str) -> str:
    return "WITH raw AS (" + EXTRACT_RAW_FIELDS_SQL + ")\nSELECT " + select + "\nFROM raw"


CLEAN_INTEGER_FIELDS_SQL = _over_raw(
    f"file_id, ord, {_clean_int('model_year')} AS model_year, "
    f"{_clean_int('electric_range')} AS electric_range, "
    f"({_int_over('model_year')} OR {_int_over('electric_range')}) AS out_of_range"
)

CLEAN_BASE_MSRP_SQL = _over_raw(
    f"file_id, ord, {_clean_price('base_msrp')} AS base_msrp, {_price_over('base_msrp')} AS out_of_range"
)

CANONICAL_EV_TYPE_SQL = _over_raw(
    f"file_id, ord, {_ev_type('ev_type')} AS ev_type, "
    f"({_ev_type('ev_type')} IS NULL OR {_ev_type('ev_type')} IN ('{_BEV}', '{_PHEV}')) AS in_domain"
)

GEOCODED_POINT_COORDINATES_SQL = _over_raw(
    f"file_id, ord, {_latitude('geocoded_column')} AS latitude, "
    f"{_longitude('geocoded_column')} AS longitude, {_point_over('geocoded_column')} AS out_of_range"
)

NORMALIZE_FEED_ROWS_SQL = _over_raw(
    "file_id, ord, dol_vehicle_id, vin_1_10, county, city, state, zip_code, legislative_district, "
    f"{_latitude('geocoded_column')} AS latitude, {_longitude('geocoded_column')} AS longitude, "
    f"{_clean_int('model_year')} AS model_year, make, model, {_ev_type('ev_type')} AS ev_type, cafv_type, "
    f"{_clean_int('electric_range')} AS electric_range, {_clean_price('base_msrp')} AS base_msrp, "
    "electric_utility"
)

_VIOLATIONS = (
    ("model_year", "overflow", _int_over("model_year")),
    ("electric_range", "overflow", _int_over("electric_range")),
    ("base_msrp", "overflow", _price_over("base_msrp")),
    ("geocoded_column", "overflow", _point_over("geocoded_column")),
    ("ev_type", "domain", f"NOT ({_ev_type('ev_type')} IS NULL OR {_ev_type('ev_type')} IN ('{_BEV}', '{_PHEV}'))"),
)

FEED_LOAD_VIOLATIONS_SQL = (
    "WITH raw AS (" + EXTRACT_RAW_FIELDS_SQL + ")\n"
    + "\nUNION ALL\n".join(
        f"SELECT file_id, ord, '{field}' AS field, '{reason}' AS reason, {field} AS raw_value "
        f"FROM raw WHERE coalesce({test}, false)"
        for field, reason, test in _VIOLATIONS
    )
)

_CLEANED_NULL = {
    "model_year": f"{_clean_int('model_year')} IS NULL",
    "electric_range": f"{_clean_int('electric_range')} IS NULL",
    "base_msrp": f"{_clean_price('base_msrp')} IS NULL",
    "geocoded_column": f"{_latitude('geocoded_column')} IS NULL",
}

FEED_QUALITY_PROFILE_SQL = (
    "WITH raw AS (" + EXTRACT_RAW_FIELDS_SQL + "),\nper_field AS (\n"
    + "\nUNION ALL\n".join(
        f"SELECT file_id, '{f}' AS field, COUNT(*) AS entries, "
        f"COUNT(*) FILTER (WHERE {f} IS NULL) AS missing, "
        f"COUNT(*) FILTER (WHERE {f} IS NOT NULL AND {_blank(f)}) AS blank, "
        + (
            f"COUNT(*) FILTER (WHERE {f} IS NOT NULL AND NOT {_blank(f)} AND {_CLEANED_NULL[f]}) AS unparsed "
            if f in _CLEANED_NULL
            else "0 AS unparsed "
        )
        + "FROM raw GROUP BY file_id"
        for f in SOURCE_FIELDS
    )
    + "\n), wanted AS (SELECT file_id, UNNEST(["
    + ", ".join(f"'{f}'" for f in SOURCE_FIELDS)
    + "]) AS field FROM feed_files)\nSELECT w.file_id, w.field, coalesce(p.entries, 0) AS entries, "
    "coalesce(p.missing, 0) AS missing, coalesce(p.blank, 0) AS blank, "
    "coalesce(p.unparsed, 0) AS unparsed\n"
    "FROM wanted w LEFT JOIN per_field p ON p.file_id = w.file_id AND p.field = w.field"
)

_LOADED = (
    "vin_1_10", "county", "city", "state", "zip_code", "legislative_district", "latitude",
    "longitude", "model_year", "make", "model", "ev_type", "cafv_type", "electric_range",
    "base_msrp", "electric_utility",
)

DUPLICATE_KEY_CONFLICTS_SQL = (
    "WITH norm AS (" + NORMALIZE_FEED_ROWS_SQL + ")\n"
    "SELECT file_id, dol_vehicle_id, COUNT(*) AS entries, MAX(ord) AS kept_ord, list_sort(list_filter(["
    + ", ".join(
        f"CASE WHEN COUNT(DISTINCT {c}) > 1 OR (COUNT({c}) > 0 AND COUNT({c}) < COUNT(*)) THEN '{c}' END"
        for c in _LOADED
    )
    + "], lambda x: x IS NOT NULL)) AS differing_fields\n"
    "FROM norm WHERE dol_vehicle_id IS NOT NULL GROUP BY file_id, dol_vehicle_id HAVING COUNT(*) >= 2"
)

# Per document in fetch order: entries, violations, and for accepted ones
# how many kept entries inserted a row or updated an existing key.
LOAD_SUMMARY_PER_FILE_SQL = (
    "WITH norm AS (" + NORMALIZE_FEED_ROWS_SQL + "),\nviol AS (" + FEED_LOAD_VIOLATIONS_SQL + "),\n"
    + """docs AS (
  SELECT f.file_id, f.fetched_at,
         (SELECT COUNT(*) FROM norm n WHERE n.file_id = f.file_id) AS entries,
         (SELECT COUNT(*) FROM viol v WHERE v.file_id = f.file_id) AS violations
  FROM feed_files f
), kept AS (
  SELECT DISTINCT n.file_id, n.dol_vehicle_id, d.fetched_at
  FROM norm n JOIN docs d ON d.file_id = n.file_id
  WHERE d.violations = 0 AND n.dol_vehicle_id IS NOT NULL
), classified AS (
  SELECT k.file_id,
         EXISTS (SELECT 1 FROM registrations r WHERE r.dol_vehicle_id = k.dol_vehicle_id)
         OR EXISTS (SELECT 1 FROM kept e WHERE e.dol_vehicle_id = k.dol_vehicle_id
                    AND (e.fetched_at < k.fetched_at OR (e.fetched_at = k.fetched_at AND e.file_id < k.file_id)))
         AS seen
  FROM kept k
), keyless AS (
  SELECT n.file_id, COUNT(*) AS c FROM norm n WHERE n.dol_vehicle_id IS NULL GROUP BY n.file_id
)
SELECT d.file_id, d.entries, d.violations, d.violations = 0 AS accepted,
       CASE WHEN d.violations = 0 THEN
         (SELECT COUNT(*) FROM classified c WHERE c.file_id = d.file_id AND NOT c.seen)
         + coalesce((SELECT k.c FROM keyless k WHERE k.file_id = d.file_id), 0)
       ELSE 0 END AS inserted,
       CASE WHEN d.violations = 0 THEN
         (SELECT COUNT(*) FROM classified c WHERE c.file_id = d.file_id AND c.seen)
       ELSE 0 END AS updated
FROM docs d
"""
)

_LOADED_LIST = ", ".join(_LOADED)
_DIFF = (
    "list_sort(list_filter(["
    + ", ".join(f"CASE WHEN prev.{c} IS DISTINCT FROM {c} THEN '{c}' END" for c in _LOADED)
    + "], lambda x: x IS NOT NULL))"
)

# Every version of every keyed vehicle: the stored row, then the kept entry
# of each accepted document in fetch order, with the previous version.
_KEY_VERSIONS_CTE = (
    "WITH norm AS (" + NORMALIZE_FEED_ROWS_SQL + "),\nviol AS (" + FEED_LOAD_VIOLATIONS_SQL + "),\n"
    + f"""accepted AS (
  SELECT f.file_id, f.fetched_at FROM feed_files f
  WHERE NOT EXISTS (SELECT 1 FROM viol v WHERE v.file_id = f.file_id)
), kept AS (
  SELECT n.*, a.fetched_at,
         ROW_NUMBER() OVER (PARTITION BY n.file_id, n.dol_vehicle_id ORDER BY n.ord DESC) AS rk
  FROM norm n JOIN accepted a ON a.file_id = n.file_id
  WHERE n.dol_vehicle_id IS NOT NULL
), versions AS (
  SELECT dol_vehicle_id, 0 AS src, NULL::TIMESTAMPTZ AS fetched_at, NULL::BIGINT AS file_id,
         {_LOADED_LIST}, created_at
  FROM registrations WHERE dol_vehicle_id IS NOT NULL
  UNION ALL
  SELECT dol_vehicle_id, 1 AS src, fetched_at, file_id, {_LOADED_LIST}, NULL::TIMESTAMP AS created_at
  FROM kept WHERE rk = 1
), w AS (
  SELECT *, LAG(struct_pack({", ".join(f"{c} := {c}" for c in _LOADED)}))
              OVER (PARTITION BY dol_vehicle_id ORDER BY src, fetched_at, file_id) AS prev
  FROM versions
), d AS (
  SELECT *, {_DIFF} AS diff FROM w
)
"""
)

VEHICLE_CHANGE_LOG_SQL = _KEY_VERSIONS_CTE + """
SELECT file_id, dol_vehicle_id,
       CASE WHEN prev IS NULL THEN 'new' WHEN len(diff) > 0 THEN 'changed' ELSE 'same' END AS change,
       CASE WHEN prev IS NOT NULL AND len(diff) > 0 THEN diff ELSE []::VARCHAR[] END AS changed_fields
FROM d WHERE src = 1
"""

REGISTRATION_HISTORY_SQL = _KEY_VERSIONS_CTE + f""", starts AS (
  SELECT *, CASE WHEN src = 0 THEN created_at ELSE timezone('UTC', fetched_at) END AS valid_from
  FROM d WHERE src = 0 OR prev IS NULL OR len(diff) > 0
)
SELECT dol_vehicle_id, valid_from,
       LEAD(valid_from) OVER (PARTITION BY dol_vehicle_id ORDER BY src, fetched_at, file_id) AS valid_to,
       file_id, {_LOADED_LIST}
FROM starts
"""

_TABLE_VALUES = ", ".join(_LOADED)


def _first_document_load(strict: bool) -> str:
    """Kept entries of the first document in fetch order, if it is accepted."""
    repeats = (
        """ AND NOT EXISTS (SELECT 1 FROM norm n WHERE n.file_id = f.file_id
                     AND n.dol_vehicle_id IS NOT NULL
                     GROUP BY n.dol_vehicle_id HAVING COUNT(*) > 1)"""
        if strict
        else ""
    )
    return (
        "WITH norm AS (" + NORMALIZE_FEED_ROWS_SQL + "),\nviol AS (" + FEED_LOAD_VIOLATIONS_SQL + "),\n"
        + f"""first_doc AS (
  SELECT file_id, fetched_at FROM feed_files ORDER BY fetched_at, file_id LIMIT 1
), accepted AS (
  SELECT * FROM first_doc f
  WHERE NOT EXISTS (SELECT 1 FROM viol v WHERE v.file_id = f.file_id){repeats}
), e AS (
  SELECT n.*, a.fetched_at,
         MIN(n.ord) OVER (PARTITION BY n.dol_vehicle_id) AS first_ord,
         ROW_NUMBER() OVER (PARTITION BY n.dol_vehicle_id ORDER BY n.ord DESC) AS rk
  FROM norm n JOIN accepted a ON a.file_id = n.file_id
), kept AS (
  SELECT * FROM e WHERE dol_vehicle_id IS NULL OR rk = 1
)
"""
    )


FEED_FULL_LOAD_SQL = _first_document_load(False) + f"""
SELECT CASE WHEN dol_vehicle_id IS NULL THEN 1 + ord ELSE 1 + first_ord END AS id,
       dol_vehicle_id, {_TABLE_VALUES}, timezone('UTC', fetched_at) AS created_at
FROM kept
"""


def _upsert_onto_registrations(strict: bool) -> str:
    pick = ", ".join(
        f"CASE WHEN k.dol_vehicle_id IS NOT NULL THEN k.{c} ELSE r.{c} END AS {c}" for c in _LOADED
    )
    base = "(SELECT coalesce(MAX(id), 0) FROM registrations)"
    return _first_document_load(strict) + f""", keyed AS (
  SELECT * FROM kept WHERE dol_vehicle_id IS NOT NULL
)
SELECT coalesce(r.id, {base} + 1 + k.first_ord) AS id,
       coalesce(r.dol_vehicle_id, k.dol_vehicle_id) AS dol_vehicle_id, {pick},
       CASE WHEN r.id IS NOT NULL THEN r.created_at ELSE timezone('UTC', k.fetched_at) END AS created_at
FROM (SELECT * FROM registrations WHERE dol_vehicle_id IS NOT NULL) r
FULL OUTER JOIN keyed k ON r.dol_vehicle_id = k.dol_vehicle_id
UNION ALL
SELECT id, dol_vehicle_id, {_TABLE_VALUES}, created_at FROM registrations WHERE dol_vehicle_id IS NULL
UNION ALL
SELECT {base} + 1 + ord, dol_vehicle_id, {_TABLE_VALUES}, timezone('UTC', fetched_at)
FROM kept WHERE dol_vehicle_id IS NULL
"""


FEED_INCREMENTAL_UPSERT_SQL = _upsert_onto_registrations(False)
STRICT_DUPLICATE_LOAD_SQL = _upsert_onto_registrations(True)

# The one-pass replay: each key's last version, stored ids kept, new ids
# numbered by document offsets (running total of entry positions of the
# accepted documents in fetch order) plus the key's first position.
BULK_HISTORY_REPLAY_SQL = _KEY_VERSIONS_CTE + f""", spans AS (
  SELECT n.file_id, a.fetched_at, MAX(n.ord) + 1 AS span
  FROM norm n JOIN accepted a ON a.file_id = n.file_id GROUP BY n.file_id, a.fetched_at
), offsets AS (
  SELECT file_id, (SELECT coalesce(MAX(id), 0) FROM registrations)
         + coalesce(SUM(span) OVER (ORDER BY fetched_at, file_id
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS off
  FROM spans
), firsts AS (
  SELECT file_id, dol_vehicle_id, MIN(ord) AS first_ord FROM norm
  WHERE dol_vehicle_id IS NOT NULL GROUP BY file_id, dol_vehicle_id
), ranked AS (
  SELECT *,
         ROW_NUMBER() OVER (PARTITION BY dol_vehicle_id ORDER BY src DESC, fetched_at DESC, file_id DESC) AS last_rk
  FROM versions
), first_doc AS (
  SELECT dol_vehicle_id, file_id, fetched_at FROM (
    SELECT dol_vehicle_id, file_id, fetched_at,
           ROW_NUMBER() OVER (PARTITION BY dol_vehicle_id ORDER BY fetched_at, file_id) AS rn
    FROM versions WHERE src = 1) WHERE rn = 1
), stored AS (
  SELECT dol_vehicle_id, id, created_at FROM registrations WHERE dol_vehicle_id IS NOT NULL
)
SELECT coalesce(s.id, o.off + 1 + fi.first_ord) AS id, l.dol_vehicle_id,
       {", ".join(f"l.{c}" for c in _LOADED)},
       coalesce(s.created_at, timezone('UTC', fd.fetched_at)) AS created_at
FROM (SELECT * FROM ranked WHERE last_rk = 1) l
LEFT JOIN stored s ON s.dol_vehicle_id = l.dol_vehicle_id
LEFT JOIN first_doc fd ON fd.dol_vehicle_id = l.dol_vehicle_id
LEFT JOIN firsts fi ON fi.file_id = fd.file_id AND fi.dol_vehicle_id = l.dol_vehicle_id
LEFT JOIN offsets o ON o.file_id = fd.file_id
UNION ALL
SELECT id, dol_vehicle_id, {_TABLE_VALUES}, created_at FROM registrations WHERE dol_vehicle_id IS NULL
UNION ALL
SELECT o.off + 1 + n.ord, NULL, {", ".join(f"n.{c}" for c in _LOADED)}, timezone('UTC', a.fetched_at)
FROM norm n JOIN accepted a ON a.file_id = n.file_id JOIN offsets o ON o.file_id = n.file_id
WHERE n.dol_vehicle_id IS NULL
"""
