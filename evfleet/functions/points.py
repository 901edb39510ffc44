"""Decode the geocoded point cell into latitude and longitude."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from evfleet.functions.numbers import fit_decimal, numeric_text, read_decimal

_POINT_SCHEMA = T.StructType([T.StructField("coordinates", T.ArrayType(T.StringType()))])
# Follows the cell's object in a list, to show that the object ends where the cell does.
_END = ',{"coordinates":["end"]}]'


# Scale, limit and precision of a coordinate.
COORDINATE = (6, 1000, 9)


def decode_point(c: Column) -> tuple[Column, Column, Column]:
    """Decode point JSON text into (latitude, longitude, out_of_range).

    The cell must be a JSON object whose 'coordinates' member is an array of
    exactly two coordinates, longitude first; each is a JSON number or a
    string holding a decimal number. Anything else (WKT, '{}', bare arrays,
    three coordinates, a null or non-numeric coordinate, invalid JSON) gives
    NULL for both. Values are rounded half away from zero to six places; if
    either reaches 1000 in magnitude both are NULL and out_of_range is true.

    The JSON reader returns each coordinate as text (a number as its JSON
    text, a string as its content), so both go through the same decimal
    parser, and booleans, objects and nulls fail it. Single quotes, which
    JSON does not allow, are refused. The reader stops after one value, so
    the cell is read as the first of exactly two entries of a list; text after its
    object would add entries or break the list.
    """
    usable, lon, lat = point_texts(c, read_point(c))
    return fit_point(usable, read_decimal(lon, COORDINATE[0]), read_decimal(lat, COORDINATE[0]))


def is_framed(c: Column) -> Column:
    """Whether a cell begins and ends as a JSON object does."""
    body = F.btrim(c, F.lit(" \t\n\r"))
    return body.startswith("{") & body.endswith("}")


def read_point(c: Column) -> Column:
    """The cell's object and the one that follows it, as far as they are JSON.

    Other cells give NULL unread: a text that the JSON reader fails on costs many times one that it reads.
    """
    listed = F.concat(F.lit("["), F.when(is_framed(c), c), F.lit(_END))
    return F.from_json(listed, T.ArrayType(_POINT_SCHEMA), {"allowSingleQuotes": "false", "mode": "PERMISSIVE"})


def point_texts(c: Column, parsed: Column) -> tuple[Column, Column, Column]:
    """(whether the cell is a point, longitude text, latitude text), cleaned for ``read_decimal``."""
    alone = (F.size(parsed) == 2) & (F.get(F.get(parsed, 1)["coordinates"], 0) == "end")
    coords = F.get(parsed, 0)["coordinates"]
    usable = is_framed(c) & F.coalesce(alone & (F.size(coords) == 2), F.lit(False))
    return usable, numeric_text(F.get(coords, 0)), numeric_text(F.get(coords, 1))


def fit_point(
    usable: Column, longitude: tuple[Column, Column], latitude: tuple[Column, Column]
) -> tuple[Column, Column, Column]:
    """(latitude, longitude, out_of_range) of two coordinates that ``read_decimal`` gives."""
    lon, lon_over = fit_decimal(*longitude, *COORDINATE)
    lat, lat_over = fit_decimal(*latitude, *COORDINATE)
    parsed_lat = lat.isNotNull() | lat_over
    parsed_lon = lon.isNotNull() | lon_over
    out_of_range = usable & parsed_lat & parsed_lon & (lat_over | lon_over)
    keep = usable & lat.isNotNull() & lon.isNotNull()
    null = F.lit(None).cast(T.DecimalType(9, 6))
    latitude = F.when(keep, lat).otherwise(null)
    longitude = F.when(keep, lon).otherwise(null)
    return latitude, longitude, F.coalesce(out_of_range, F.lit(False))
