"""Connected components of an undirected graph held as an edge DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


def _written(df: DataFrame, what: Column) -> tuple[DataFrame, int]:
    """``df`` cut from its lineage, and a count made while it was written."""
    seen = Observation()
    df = df.observe(seen, what.alias("n")).checkpoint()
    return df, seen.get["n"]


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node id of its component.

    ``edges`` has columns src and dst of one orderable type; edges holding
    NULL are ignored. Output: node, component.

    Every node hooks to its smallest neighbour, chains of hooks are
    followed to their ends by pointer doubling, and the graph is contracted
    to those ends; this repeats until no edge is left. A node that survives
    two contractions has absorbed another one, so the nodes halve and the
    rounds grow with the logarithm of the graph, whatever its diameter.
    Each step is written to the session's checkpoint folder, which cuts the
    lineage and outlives lost executors.
    """
    left = edges.filter("src IS NOT NULL AND dst IS NOT NULL").select("src", "dst").distinct().checkpoint()
    levels: list[DataFrame] = []
    while True:
        back = F.struct(F.col("dst").alias("src"), F.col("src").alias("dst"))
        both = left.select(F.inline(F.array(F.struct("src", "dst"), back)))
        hooks = both.groupBy(F.col("src").alias("node")).agg(
            F.least(F.min("dst"), F.col("src")).alias("component")
        )
        ends = _follow(hooks)
        levels.append(ends)
        left, edges_left = _written(
            left.join(ends.select(F.col("node").alias("src"), F.col("component").alias("_src")), "src")
            .join(ends.select(F.col("node").alias("dst"), F.col("component").alias("_dst")), "dst")
            .filter("_src != _dst")
            .select(F.least("_src", "_dst").alias("src"), F.greatest("_src", "_dst").alias("dst"))
            .distinct(),
            F.count(F.lit(1)),
        )
        if not edges_left:
            break
    labels = levels.pop()
    while levels:
        labels = _look_up(levels.pop(), labels).select("node", "component")
    return labels


def _look_up(labels: DataFrame, nexts: DataFrame) -> DataFrame:
    """Replace each component by its own component in ``nexts``, if it has one."""
    onward = nexts.select(F.col("node").alias("component"), F.col("component").alias("_next"))
    return labels.join(onward, "component", "left").select(
        "node",
        F.coalesce("_next", "component").alias("component"),
        F.coalesce(F.col("_next") != F.col("component"), F.lit(False)).alias("_moved"),
    )


def _follow(hooks: DataFrame) -> DataFrame:
    """Follow chains of hooks to their ends, doubling the stride each round."""
    while True:
        step, moved = _written(_look_up(hooks, hooks), F.count_if("_moved"))
        hooks = step.select("node", "component")
        if not moved:
            return hooks
