"""Schemas and fixed vocabularies of the registration data."""

from __future__ import annotations

from pyspark.sql import types as T

# The two vehicle-type labels the registration table accepts.
BEV = "Battery Electric Vehicle (BEV)"
PHEV = "Plug-in Hybrid Electric Vehicle (PHEV)"
EV_TYPES = (BEV, PHEV)

# Prefixes of the raw vehicle-type text and the label each one maps to.
EV_TYPE_PREFIXES = (("Battery Electric", BEV), ("Plug-in Hybrid", PHEV))

# The 16 source fields of a feed document, in the publisher's order.
SOURCE_FIELDS = (
    "vin_1_10",
    "county",
    "city",
    "state",
    "zip_code",
    "model_year",
    "make",
    "model",
    "ev_type",
    "cafv_type",
    "electric_range",
    "base_msrp",
    "legislative_district",
    "dol_vehicle_id",
    "geocoded_column",
    "electric_utility",
)

# Source fields copied into the table verbatim.
TEXT_FIELDS = (
    "dol_vehicle_id",
    "vin_1_10",
    "county",
    "city",
    "state",
    "zip_code",
    "legislative_district",
    "make",
    "model",
    "cafv_type",
    "electric_utility",
)

# The 17 loaded columns of a normalized record, in table order.
RECORD_COLUMNS = (
    "dol_vehicle_id",
    "vin_1_10",
    "county",
    "city",
    "state",
    "zip_code",
    "legislative_district",
    "latitude",
    "longitude",
    "model_year",
    "make",
    "model",
    "ev_type",
    "cafv_type",
    "electric_range",
    "base_msrp",
    "electric_utility",
)

# The 16 columns an upsert overwrites (every loaded column but the key).
UPDATE_COLUMNS = RECORD_COLUMNS[1:]

TABLE_COLUMNS = ("id",) + RECORD_COLUMNS + ("created_at",)

LAT_LON_TYPE = T.DecimalType(9, 6)
MSRP_TYPE = T.DecimalType(12, 2)

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("dol_vehicle_id", T.StringType()),
        T.StructField("vin_1_10", T.StringType()),
        T.StructField("county", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("zip_code", T.StringType()),
        T.StructField("legislative_district", T.StringType()),
        T.StructField("latitude", LAT_LON_TYPE),
        T.StructField("longitude", LAT_LON_TYPE),
        T.StructField("model_year", T.IntegerType()),
        T.StructField("make", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("ev_type", T.StringType()),
        T.StructField("cafv_type", T.StringType()),
        T.StructField("electric_range", T.IntegerType()),
        T.StructField("base_msrp", MSRP_TYPE),
        T.StructField("electric_utility", T.StringType()),
    ]
)

REGISTRATION_SCHEMA = T.StructType(
    [T.StructField("id", T.LongType(), nullable=False)]
    + list(RECORD_SCHEMA.fields)
    + [T.StructField("created_at", T.TimestampNTZType())]
)

COLUMN_DESCRIPTOR = T.StructType(
    [
        T.StructField("fieldName", T.StringType()),
        T.StructField("flags", T.ArrayType(T.StringType())),
        T.StructField("dataTypeName", T.StringType()),
        T.StructField("name", T.StringType()),
    ]
)

FEED_FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("source_url", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("columns", T.ArrayType(COLUMN_DESCRIPTOR)),
    ]
)

FEED_ROWS_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("ord", T.LongType()),
        T.StructField("cells", T.ArrayType(T.StringType())),
    ]
)

FEED_DOCUMENTS_SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

TABLE_SCHEMAS = {
    "registrations": REGISTRATION_SCHEMA,
    "feed_files": FEED_FILES_SCHEMA,
    "feed_rows": FEED_ROWS_SCHEMA,
    "feed_documents": FEED_DOCUMENTS_SCHEMA,
}
