"""Lenient number parsing with strict storage ranges.

The feed publishes numbers as text ('26,845', ' 2021 ', '$52000', '525e2',
full-width digits, ...). A value that cannot be parsed becomes NULL; a value
that parses but does not fit its stored column is reported as out of range,
because the stored table refuses it and that rejects the whole load.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from evfleet.functions.text import ascii_digits, strip_unicode

# Digit groups may be separated by single underscores, as in 1_000.
_DIGITS = r"[0-9]+(_[0-9]+)*"
# An optionally signed integer.
INTEGER_PATTERN = rf"^[+-]?{_DIGITS}$"
# An optionally signed decimal number with optional fraction and exponent.
DECIMAL_PATTERN = rf"^[+-]?({_DIGITS}([.]({_DIGITS})?)?|[.]{_DIGITS})([eE][+-]?{_DIGITS})?$"

INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1

# Scale, limit and precision of a price.
PRICE = (2, 10**10, 12)

# Working precision for parsed decimals: 12 integer and 26 fraction digits.
_WIDE = T.DecimalType(38, 26)


def numeric_text(c: Column) -> Column:
    """The text without surrounding Unicode white space, its digits as ASCII ones."""
    return ascii_digits(strip_unicode(c))


def price_text(c: Column) -> Column:
    """As ``numeric_text``, after all commas have been deleted."""
    return numeric_text(F.translate(c, ",", ""))


def parse_int32(c: Column) -> tuple[Column, Column]:
    """Parse integer text into (value INT, out_of_range BOOLEAN).

    Surrounding Unicode white space is removed; a sign, digits of any Unicode
    digit set and single underscores between digits are accepted. Anything
    else ('2021.0', '1e3', '1,000', 'n/a', '') gives a NULL value. A parsed
    value beyond 32 bits gives a NULL value and out_of_range true.
    """
    return fit_int32(*read_integer(numeric_text(c)))


def read_integer(text: Column) -> tuple[Column, Column]:
    """(whether cleaned text is an integer, its value as LONG if that has up to ten digits)."""
    parses = F.coalesce(text.rlike(INTEGER_PATTERN), F.lit(False))
    body = F.translate(text, "_", "")
    magnitude = F.ltrim(body, F.lit("+-0"))  # an integer has no other sign than its first character
    unsigned = F.when(magnitude == "", F.lit(0).cast("long")).when(F.length(magnitude) <= 10, magnitude.try_cast("long"))
    return parses, F.when(parses, F.when(body.startswith("-"), -unsigned).otherwise(unsigned))


def fit_int32(parses: Column, number: Column) -> tuple[Column, Column]:
    """(value INT, out_of_range BOOLEAN) of what ``read_integer`` gives."""
    fits = F.coalesce(number.between(INT32_MIN, INT32_MAX), F.lit(False))
    return F.when(parses & fits, number.cast("int")), parses & ~fits


def parse_decimal(
    text: Column, scale: int, limit: int, precision: int
) -> tuple[Column, Column]:
    """Parse cleaned decimal text, round half away from zero to ``scale``.

    Returns (value DECIMAL(precision, scale), out_of_range BOOLEAN); the value
    is out of range when its rounded magnitude reaches ``limit``.
    """
    return fit_decimal(*read_decimal(text, scale), scale, limit, precision)


def read_decimal(text: Column, scale: int) -> tuple[Column, Column]:
    """(whether cleaned text is a decimal number, its rounded value unless that is too large to hold)."""
    parses = F.coalesce(text.rlike(DECIMAL_PATTERN), F.lit(False))
    plain = F.translate(text, "_", "")
    scaled = plain.contains("e") | plain.contains("E")
    # zero whatever the exponent, or an exponent so far below zero that nothing is left
    zero = ~F.regexp_replace(plain, "[eE].*$", "").rlike("[1-9]") | plain.rlike("[eE]-0*[1-9][0-9]{9,}$")
    wide = F.when(scaled & zero, F.lit(0).cast(_WIDE)).otherwise(plain.try_cast(_WIDE))
    return parses, F.when(parses, F.round(wide, scale))


def fit_decimal(parses: Column, rounded: Column, scale: int, limit: int, precision: int) -> tuple[Column, Column]:
    """(value DECIMAL(precision, scale), out_of_range BOOLEAN) of what ``read_decimal`` gives."""
    fits = F.coalesce(F.abs(rounded) < F.lit(limit), F.lit(False))
    return F.when(parses & fits, rounded.cast(T.DecimalType(precision, scale))), parses & ~fits


def parse_price(c: Column) -> tuple[Column, Column]:
    """Parse price text into (value DECIMAL(12,2), out_of_range BOOLEAN).

    Commas are deleted first, then surrounding white space; the rest must be
    a decimal number such as '52000', '+215', '.5' or '525e2' ('$52000',
    '1d', hex, 'nan' and 'inf' give NULL). The value is rounded half away
    from zero to cents; 10^10 or more is out of range.
    """
    return parse_decimal(price_text(c), *PRICE)
