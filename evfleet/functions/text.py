"""Text helpers shared by the cleaners."""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

@lru_cache(maxsize=1)
def unicode_space() -> str:
    """Every white-space character (spaces, tabs, no-break spaces, ...).

    Built by rule from the Unicode database: the characters Python's
    str.strip() removes.
    """
    return "".join(chr(cp) for cp in range(sys.maxunicode + 1) if chr(cp).isspace())


def strip_unicode(c: Column) -> Column:
    """Remove leading and trailing Unicode white space (no regex)."""
    return F.btrim(c, F.lit(unicode_space()))


def is_blank(c: Column) -> Column:
    """True for '' and for text of Unicode white space only."""
    return F.length(strip_unicode(c)) == 0


@lru_cache(maxsize=1)
def _unicode_digit_table() -> tuple[str, str]:
    """Every non-ASCII decimal digit of the Unicode database and its value.

    Built from the Unicode 'decimal' property rather than listed, so it
    covers full-width, Arabic-Indic, Devanagari and all other digit sets.
    """
    src, dst = [], []
    for cp in range(0x80, sys.maxunicode + 1):
        ch = chr(cp)
        value = unicodedata.decimal(ch, None)
        if value is not None:
            src.append(ch)
            dst.append(str(value))
    return "".join(src), "".join(dst)


def ascii_digits(c: Column) -> Column:
    """Replace every Unicode decimal digit by its ASCII digit.

    Pure ASCII text (as many characters as bytes) skips the table lookup.
    """
    src, dst = _unicode_digit_table()
    return F.when(F.length(c) == F.octet_length(c), c).otherwise(F.translate(c, src, dst))
