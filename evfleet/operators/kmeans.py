"""Lloyd's k-means on two coordinates with a driver-held list of centres."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _nearest(x: Column, y: Column, centers: list[tuple[float, float]]) -> Column:
    """Index of the nearest centre by squared distance; ties to the lower index."""
    dists = F.array(
        *[(x - F.lit(float(cx))) * (x - F.lit(float(cx))) + (y - F.lit(float(cy))) * (y - F.lit(float(cy)))
          for cx, cy in centers]
    )
    return (F.array_position(dists, F.array_min(dists)) - 1).cast("int")


def lloyd(
    points: DataFrame,
    initial: list[tuple[float, float]],
    x: str = "x",
    y: str = "y",
    max_rounds: int = 100,
) -> tuple[DataFrame, list[tuple[float, float]]]:
    """Assign points to centres and move centres to their points' means.

    Each round is one aggregate over the points: it assigns with the
    current centres, counts assignments that differ from the previous
    round's, and returns at most k new means to the driver (k is the
    length of ``initial``). A centre without points stays. Stops when no
    assignment changes or after ``max_rounds``. Returns the points with a
    ``cluster`` column, and the final centres.
    """
    # Checkpointed (lineage cut, survives a lost executor) and cached, so
    # every round reads the points from memory.
    pts = points.checkpoint().cache()
    centers = list(initial)
    previous = None
    for _ in range(max_rounds):
        current = _nearest(F.col(x), F.col(y), centers)
        changed = (
            F.lit(1) if previous is None else F.when(current != _nearest(F.col(x), F.col(y), previous), 1)
        )
        stats = (
            pts.groupBy(current.alias("c"))
            .agg(F.avg(x).alias("mx"), F.avg(y).alias("my"), F.count(changed).alias("moved"))
            .collect()
        )
        moved = sum(r.moved for r in stats)
        if previous is not None and moved == 0:
            break
        means = {r.c: (r.mx, r.my) for r in stats}
        previous = centers
        centers = [means.get(i, centers[i]) for i in range(len(centers))]
    assigned = pts.withColumn("cluster", _nearest(F.col(x), F.col(y), centers))
    return assigned, centers
