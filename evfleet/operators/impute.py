"""Back-off group statistics: learn a value per attribute combination.

A model is a list of levels, from the most specific key set to the
empty one. Each level is an aggregate of the training rows; a row is
predicted from the most specific level whose group has enough training
rows. Fitting is one aggregate per level (combined map-side), prediction
one join per level against tables whose size is the number of distinct
key combinations, so Spark broadcasts them while they are small.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Stat = Callable[[str], Column]


def median_stat(col: str) -> Column:
    return F.percentile_approx(col, 0.5, 1000).cast("double")


def mean_stat(col: str) -> Column:
    return F.avg(col).cast("double")


def fit_levels(
    train: DataFrame, target: str, levels: Sequence[Sequence[str]], stat: Stat
) -> list[DataFrame]:
    """One table of (keys..., _value, _n) per level."""
    return [
        train.groupBy(*keys).agg(stat(target).alias("_value"), F.count(F.lit(1)).alias("_n"))
        for keys in levels
    ]


def fit_vote_levels(
    train: DataFrame, target: str, levels: Sequence[Sequence[str]]
) -> list[DataFrame]:
    """One table of (keys..., _value, _n) per level: the most frequent label."""
    out = []
    for keys in levels:
        per_label = train.groupBy(*keys, target).agg(F.count(F.lit(1)).alias("_c"))
        out.append(
            per_label.groupBy(*keys).agg(
                F.max_by(target, F.struct("_c", F.col(target))).alias("_value"),
                F.sum("_c").alias("_n"),
            )
        )
    return out


def predict_levels(
    rows: DataFrame,
    tables: Sequence[DataFrame],
    levels: Sequence[Sequence[str]],
    min_rows: int = 1,
    name: str = "prediction",
) -> DataFrame:
    """Add ``name``: the value of the most specific level with a group.

    Keys match NULL-safely, so a NULL attribute is a category of its own.
    """
    out = rows
    picks = []
    for i, (keys, table) in enumerate(zip(levels, tables)):
        t = table.filter(F.col("_n") >= min_rows).select(
            *[F.col(k).alias(f"_k{i}_{k}") for k in keys], F.col("_value").alias(f"_v{i}")
        )
        if keys:
            cond = None
            for k in keys:
                c = F.col(k).eqNullSafe(F.col(f"_k{i}_{k}"))
                cond = c if cond is None else cond & c
            out = out.join(t, cond, "left").drop(*[f"_k{i}_{k}" for k in keys])
        else:
            overall = t.first()
            out = out.withColumn(f"_v{i}", F.lit(overall[f"_v{i}"] if overall else None))
        picks.append(F.col(f"_v{i}"))
    return out.withColumn(name, F.coalesce(*picks)).drop(*[f"_v{i}" for i in range(len(levels))])
