"""Plain-Python statements of the cleaning rules, used as brute-force checks.

Each function handles one raw text value the slow, obvious way with the
Python standard library, so the Spark expressions can be compared with it
on every entry of a table.
"""

from __future__ import annotations

import json
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

BEV = "Battery Electric Vehicle (BEV)"
PHEV = "Plug-in Hybrid Electric Vehicle (PHEV)"
_G = r"\d+(?:_\d+)*"
_INT = re.compile(rf"[+-]?{_G}")
_DEC = re.compile(rf"[+-]?(?:{_G}(?:\.(?:{_G})?)?|\.{_G})(?:[eE][+-]?{_G})?")


def strip(s: str) -> str:
    return s.strip()


def clean_int(s):
    """(value, out_of_range) by Python's int() grammar, 32-bit range."""
    if s is None:
        return None, False
    t = strip(s)
    if not _INT.fullmatch(t) or not t.isascii() and not all(c.isdecimal() or c in "+-_" for c in t):
        return None, False
    v = int(t)
    if -(2**31) <= v <= 2**31 - 1:
        return v, False
    return None, True


def _decimal(t: str):
    # Decimal refuses very large exponents, also those of zero
    return Decimal(t.replace("_", "")) if float(t) else Decimal(0)


def clean_price(s):
    """(value, out_of_range): commas out, strip, decimal, cents, < 10^10."""
    if s is None:
        return None, False
    t = strip(s.replace(",", ""))
    if not _DEC.fullmatch(t):
        return None, False
    try:
        v = _decimal(t).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None, True
    if abs(v) >= Decimal(10) ** 10:
        return None, True
    return v, False


def ev_type(s):
    """(label, in_domain)."""
    if s is None or s == "":
        return None, True
    t = strip(s)
    if t.startswith("Battery Electric"):
        t = BEV
    elif t.startswith("Plug-in Hybrid"):
        t = PHEV
    return t, t in (BEV, PHEV)


def _coordinate(x):
    if isinstance(x, bool) or x is None:
        return None
    if isinstance(x, (int, float)):
        return Decimal(repr(x)) if isinstance(x, float) else Decimal(x)
    if isinstance(x, str):
        t = strip(x)
        return _decimal(t) if _DEC.fullmatch(t) else None
    return None


def point(s):
    """(latitude, longitude, out_of_range)."""
    if s is None:
        return None, None, False
    try:
        obj = json.loads(s)
    except ValueError:
        return None, None, False
    if not isinstance(obj, dict):
        return None, None, False
    coords = obj.get("coordinates")
    if not isinstance(coords, list) or len(coords) != 2:
        return None, None, False
    lon, lat = (_coordinate(c) for c in coords)
    if lon is None or lat is None:
        return None, None, False
    q = Decimal("0.000001")
    lat, lon = (v.quantize(q, rounding=ROUND_HALF_UP) for v in (lat, lon))
    if abs(lat) >= 1000 or abs(lon) >= 1000:
        return None, None, True
    return lat, lon, False
