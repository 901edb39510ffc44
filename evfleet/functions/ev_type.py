"""Canonical vehicle-type labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from evfleet.functions.text import strip_unicode
from evfleet.schema import EV_TYPE_PREFIXES, EV_TYPES


def canonical_ev_type(c: Column) -> Column:
    """Map raw vehicle-type text to the stored label.

    NULL and '' give NULL. Otherwise the text is stripped of surrounding
    white space; a 'Battery Electric' or 'Plug-in Hybrid' prefix (case
    sensitive) gives that type's label, and any other text is kept stripped,
    so white space alone becomes ''.
    """
    stripped = strip_unicode(c)
    out = stripped
    for prefix, label in reversed(EV_TYPE_PREFIXES):
        out = F.when(stripped.startswith(prefix), F.lit(label)).otherwise(out)
    return F.when(c.isNull() | (c == ""), F.lit(None).cast("string")).otherwise(out)


def ev_type_in_domain(label: Column) -> Column:
    """True when a canonical label is NULL or one of the two stored labels."""
    return label.isNull() | label.isin(*EV_TYPES)
