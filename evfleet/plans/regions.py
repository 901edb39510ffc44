"""Service regions and geographic clusters derived from the table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from evfleet.operators.graph import connected_components
from evfleet.operators.kmeans import lloyd
from evfleet.sources.tables import read_table

# Node ids carry their kind as a prefix that sorts counties first, so the
# smallest id of a component is its smallest county name.
_COUNTY, _UTILITY = "0:", "1:"


def utility_county_components(reg: DataFrame) -> DataFrame:
    """Connected components of the county-utility graph.

    An edge joins a county and a utility string that some row carries
    together (utility strings are never split). region is the smallest
    county of the component; region_counties and region_utilities count
    its nodes.
    """
    pairs = reg.filter(F.col("county").isNotNull() & F.col("electric_utility").isNotNull())
    edges = pairs.select(
        F.concat(F.lit(_COUNTY), "county").alias("src"),
        F.concat(F.lit(_UTILITY), "electric_utility").alias("dst"),
    ).distinct()
    labels = connected_components(edges)
    kind = F.when(F.col("node").startswith(_COUNTY), "county").otherwise("utility")
    nodes = labels.select(
        kind.alias("node_kind"),
        F.expr("substring(node, 3)").alias("node"),
        F.expr("substring(component, 3)").alias("region"),
    )
    sizes = nodes.groupBy("region").agg(
        F.count(F.when(F.col("node_kind") == "county", 1)).alias("region_counties"),
        F.count(F.when(F.col("node_kind") == "utility", 1)).alias("region_utilities"),
    )
    return nodes.join(sizes, "region").select(
        "node_kind", "node", "region", "region_counties", "region_utilities"
    )


def utility_county_components_at(spark: SparkSession, root: str) -> DataFrame:
    return utility_county_components(read_table(spark, root, "registrations"))


def zip_points(reg: DataFrame) -> DataFrame:
    """One point per ZIP code: the exact mean of its rows' coordinates."""
    located = reg.filter(
        F.col("zip_code").isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    )
    return located.groupBy("zip_code").agg(
        F.count(F.lit(1)).alias("rows"),
        (F.sum("latitude") / F.count("latitude")).cast(T.DoubleType()).alias("lat"),
        (F.sum("longitude") / F.count("longitude")).cast(T.DoubleType()).alias("lon"),
    )


def zip_region_clusters(reg: DataFrame, k: int = 8, max_rounds: int = 100) -> DataFrame:
    """k-means of ZIP points, seeded with the k ZIPs with the most rows."""
    points = zip_points(reg)
    seeds = points.orderBy(F.col("rows").desc(), F.col("zip_code")).limit(k).collect()
    if not seeds:
        return points.select(
            "zip_code",
            F.lit(None).cast("int").alias("cluster"),
            F.lit(None).cast("double").alias("center_lat"),
            F.lit(None).cast("double").alias("center_lon"),
        ).limit(0)
    assigned, centers = lloyd(
        points, [(r.lat, r.lon) for r in seeds], x="lat", y="lon", max_rounds=max_rounds
    )
    center_lat = F.element_at(F.array(*[F.lit(c[0]) for c in centers]), F.col("cluster") + 1)
    center_lon = F.element_at(F.array(*[F.lit(c[1]) for c in centers]), F.col("cluster") + 1)
    return assigned.select(
        "zip_code",
        F.col("cluster").cast("int"),
        center_lat.cast("double").alias("center_lat"),
        center_lon.cast("double").alias("center_lon"),
    )


def zip_region_clusters_at(spark: SparkSession, root: str) -> DataFrame:
    return zip_region_clusters(read_table(spark, root, "registrations"))


# The service regions in plain SQL: reachability over the county-utility
# edges by a recursive query, each node labelled with its smallest county.
UTILITY_COUNTY_COMPONENTS_SQL = """
WITH RECURSIVE e AS (
  SELECT DISTINCT '0:' || county AS a, '1:' || electric_utility AS b
  FROM registrations WHERE county IS NOT NULL AND electric_utility IS NOT NULL
), edges AS (
  SELECT a, b FROM e UNION ALL SELECT b AS a, a AS b FROM e
), reach(node, other) AS (
  SELECT DISTINCT a, a FROM edges
  UNION
  SELECT r.node, ed.b FROM reach r JOIN edges ed ON ed.a = r.other
), comp AS (
  SELECT node, MIN(other) AS component FROM reach GROUP BY node
), labelled AS (
  SELECT CASE WHEN starts_with(node, '0:') THEN 'county' ELSE 'utility' END AS node_kind,
         substring(node, 3) AS node, substring(component, 3) AS region
  FROM comp
)
SELECT l.node_kind, l.node, l.region, s.region_counties, s.region_utilities
FROM labelled l JOIN (
  SELECT region,
         COUNT(*) FILTER (WHERE node_kind = 'county') AS region_counties,
         COUNT(*) FILTER (WHERE node_kind = 'utility') AS region_utilities
  FROM labelled GROUP BY region
) s ON s.region = l.region
"""
