"""Counting, ranking, cent-exact statistics and nesting.

These take column names, so they apply to any table; the reports are thin
layers over them. All are built-in Spark aggregates and windows: counts and
sums combine map-side before the shuffle, and per-group limits are pushed
below the shuffle by Spark's window group limit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

UNKNOWN = "Unknown"


def label_nulls(c: str | Column, label: str = UNKNOWN) -> Column:
    """Show NULL as ``label`` (the reports' 'Unknown')."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col, F.lit(label))


def count_by(df: DataFrame, keys: Sequence[str | Column], name: str = "n") -> DataFrame:
    """Row count per key combination; NULL keys form their own groups."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order``; ties at the cut are cut."""
    return df.orderBy(*order).limit(k)


def top_n_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    n: int,
    rank_col: str | None = None,
) -> DataFrame:
    """At most ``n`` rows per group by ``order``; ties beyond the cut drop.

    With ``rank_col`` the 1-based rank is kept in that column.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    name = rank_col or "_rank"
    ranked = df.withColumn(name, F.row_number().over(w)).filter(F.col(name) <= n)
    return ranked if rank_col else ranked.drop(name)


def nest_by_group(
    df: DataFrame, group: str, rank_col: str, payload: Sequence[str], name: str
) -> DataFrame:
    """One row per group holding its rows as a list ordered by ``rank_col``.

    Meant for already-cut rankings, so every list is bounded by the cut.
    """
    entry = F.struct(F.col(rank_col).alias("_r"), *[F.col(c) for c in payload])
    listed = F.array_sort(F.collect_list(entry))
    stripped = F.transform(listed, lambda e: F.struct(*[e[c].alias(c) for c in payload]))
    return df.groupBy(group).agg(stripped.alias(name))


def rounded_mean(x: str | Column, precision: int, scale: int = 2) -> Column:
    """Exact mean of a decimal column, rounded once half away from zero.

    The sum is kept as a decimal and divided by the count, so the mean is
    exact before the single rounding cast (Spark's ``avg`` on decimals rounds
    to six places first).
    """
    col = F.col(x) if isinstance(x, str) else x
    return (F.sum(col) / F.count(col)).cast(T.DecimalType(precision, scale))


def rounded_integer_mean(x: str | Column, precision: int, scale: int = 2) -> Column:
    """Exact mean of an integer column, rounded half away from zero."""
    col = F.col(x) if isinstance(x, str) else x
    total = F.sum(col).cast(T.DecimalType(20, 0))
    return (total / F.count(col)).cast(T.DecimalType(precision, scale))


def exact_percentiles(x: str | Column, ps: Sequence[float]) -> Column:
    """Interpolated percentiles at zero-based rank p*(n-1), as doubles.

    Spark's exact ``percentile`` keeps value counts per group and combines
    them map-side, so its buffer grows with distinct values, not rows.
    """
    col = F.col(x) if isinstance(x, str) else x
    return F.percentile(col.cast("double"), list(ps))


def to_cents(x: Column, precision: int = 12) -> Column:
    """Round a double statistic of cent values half away from zero to cents.

    Going through four places first removes the binary noise of the double
    (x.xx4999999 for x.xx5), so the result equals exact decimal rounding.
    """
    return x.cast(T.DecimalType(20, 4)).cast(T.DecimalType(precision, 2))
