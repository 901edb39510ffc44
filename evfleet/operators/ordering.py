"""Ranks over whole tables, and how two orders of the same rows disagree."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right, insort

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows whose order one task compares.
BLOCK = 1 << 14


def with_rank(df: DataFrame, order: list[str], name: str) -> DataFrame:
    """Add the place of each row, from 0, in ``order``, which has to be unique.

    Ranges of rows are sorted side by side; only their sizes are summed up in one place.
    """
    dealt = df.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = dealt.withColumn("_at", F.monotonically_increasing_id()).checkpoint()
    placed = placed.withColumn("_range", F.shiftright("_at", 33))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("_range").count().select("_range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    rank = F.col("_start") + F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))
    return placed.join(starts, "_range").withColumn(name, rank).drop("_range", "_start", "_at")


def _overtaken_in_range(rows: pd.DataFrame) -> pd.DataFrame:
    """Rows of one range of the first order: how many later ones come earlier in the second."""
    rows, seen, found = rows.sort_values("first", ascending=False), [], []
    for second in rows["second"].tolist():
        found.append(bisect_left(seen, second))
        insort(seen, second)
    return pd.DataFrame({"first": rows["first"], "n": found})


def _overtaken_across_ranges(rows: pd.DataFrame) -> pd.DataFrame:
    """Rows of one range of the second order: how many earlier ones are from later ranges of the first."""
    rows, seen, found = rows.sort_values("second"), [], []
    for part in rows["first_range"].tolist():
        found.append(len(seen) - bisect_right(seen, part))
        insort(seen, part)
    return pd.DataFrame({"first": rows["first"], "n": found})


def overtaken(df: DataFrame, first: list[str], second: list[str], block: int = BLOCK) -> DataFrame:
    """Add ``overtaken_by``: rows that come later in one order and earlier in the other.

    ``first`` and ``second`` are lists of columns; both orders have to be unique.
    Both are cut into ranges of ``block`` rows (more in very large tables). For each
    row, those in other ranges of both orders are taken from a grid of counts;
    those that share a range with it are counted there. No pairs are built.
    """
    ranked = with_rank(with_rank(df, first, "first"), second, "second").checkpoint()
    n = ranked.count()
    block = max(block, math.isqrt(n))
    ranges = -(-n // block)
    ranked = ranked.withColumns({f"{name}_range": F.floor(F.col(name) / block) for name in ("first", "second")})
    cells = ranked.groupBy("first_range", "second_range").count()
    at = {"first_range": F.floor(F.col("id") / max(ranges, 1)), "second_range": F.col("id") % max(ranges, 1)}
    grid = df.sparkSession.range(ranges * ranges).select(*(c.alias(name) for name, c in at.items())).join(cells, list(at), "left")
    earlier = Window.partitionBy("first_range").orderBy("second_range").rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy("second_range").orderBy(F.desc("first_range")).rowsBetween(Window.unboundedPreceding, -1)
    elsewhere = grid.withColumn("n", F.sum("count").over(earlier)).withColumn("n", F.sum("n").over(later))
    result = "first long, n long"
    counted = [
        ranked.join(elsewhere.select(*at, "n"), list(at)).select("first", "n"),
        ranked.select("first", "second", "first_range").groupBy("first_range").applyInPandas(_overtaken_in_range, result),
        ranked.select("first", "second", "first_range", "second_range").groupBy("second_range").applyInPandas(_overtaken_across_ranges, result),
    ]
    total = counted[0].unionByName(counted[1]).unionByName(counted[2]).groupBy("first").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("overtaken_by"))
    return ranked.join(total, "first").drop("first", "second", "first_range", "second_range")
