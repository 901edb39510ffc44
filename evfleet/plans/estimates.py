"""Approximate answers with bounded error, from mergeable sketches.

Distinct counts use HyperLogLog++ and percentiles the Greenwald-Khanna
sketch; both keep a fixed-size state per group that merges map-side, so a
group holding a large share of the rows costs no more than any other.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from evfleet.schema import EV_TYPES
from evfleet.sources.header import EXTRACT_RAW_FIELDS_SQL, extract_raw_fields
from evfleet.sources.tables import read_table

# Relative standard deviation of the distinct-count sketch: 1%, so the
# promised 5% error is five standard deviations away.
DISTINCT_RSD = 0.01
# Percentile sketch accuracy: rank error at most n / 10000.
PERCENTILE_ACCURACY = 10000


def _raw(spark: SparkSession, root: str) -> DataFrame:
    return extract_raw_fields(read_table(spark, root, "feed_files"), read_table(spark, root, "feed_rows"))


def approx_distinct_vehicles_by_county(raw: DataFrame) -> DataFrame:
    """Estimated distinct raw vehicle keys per raw county text."""
    return raw.groupBy("county").agg(
        F.approx_count_distinct("dol_vehicle_id", DISTINCT_RSD).alias("approx_vehicles")
    )


def approx_distinct_vehicles_by_county_at(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_vehicles_by_county(_raw(spark, root))


def top_makes(raw: DataFrame, share: float = 0.02) -> DataFrame:
    """Makes (exact raw text) holding at least ``share`` of the entries.

    The counts are exact: grouping by make combines map-side, and the make
    vocabulary is small, so exact counts cost no more than a sketch here.
    The total comes from a window over the already aggregated makes.
    """
    counts = raw.filter(F.col("make").isNotNull()).groupBy("make").agg(
        F.count(F.lit(1)).alias("approx_entries")
    )
    total = F.sum("approx_entries").over(Window.partitionBy())
    ratio = Fraction(share).limit_denominator(10**6)
    # count / total >= share, compared in integers
    keep = F.col("approx_entries") * ratio.denominator >= F.col("_total") * ratio.numerator
    return counts.withColumn("_total", total).filter(keep).drop("_total")


def approx_top_makes_at(spark: SparkSession, root: str) -> DataFrame:
    return top_makes(_raw(spark, root))


def approx_msrp_percentiles_by_zip(reg: DataFrame, min_rows: int = 10) -> DataFrame:
    """Sketch median and 90th percentile of prices per ZIP code."""
    base = reg.filter(F.col("base_msrp").isNotNull() & F.col("zip_code").isNotNull())
    g = base.groupBy("zip_code").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("base_msrp", [0.5, 0.9], PERCENTILE_ACCURACY).alias("_p"),
    )
    return g.filter(F.col("n") >= min_rows).select(
        "zip_code",
        "n",
        F.col("_p")[0].cast("decimal(12,2)").alias("approx_median"),
        F.col("_p")[1].cast("decimal(12,2)").alias("approx_p90"),
    )


def approx_msrp_percentiles_by_zip_at(spark: SparkSession, root: str) -> DataFrame:
    return approx_msrp_percentiles_by_zip(read_table(spark, root, "registrations"))


def approx_range_median_by_ev_type(reg: DataFrame) -> DataFrame:
    """Sketch median of electric range per vehicle type."""
    base = reg.filter(F.col("electric_range").isNotNull() & F.col("ev_type").isin(*EV_TYPES))
    return base.groupBy("ev_type").agg(
        F.count(F.lit(1)).alias("vehicles"),
        F.percentile_approx("electric_range", 0.5, PERCENTILE_ACCURACY).cast("int").alias("approx_median"),
    )


def approx_range_median_by_ev_type_at(spark: SparkSession, root: str) -> DataFrame:
    return approx_range_median_by_ev_type(read_table(spark, root, "registrations"))


# The makes holding at least 2% of the entries, in plain SQL.
APPROX_TOP_MAKES_SQL = (
    "WITH raw AS ("
    + EXTRACT_RAW_FIELDS_SQL
    + """), c AS (
  SELECT make, COUNT(*) AS approx_entries FROM raw WHERE make IS NOT NULL GROUP BY make
)
SELECT make, approx_entries FROM c
WHERE approx_entries * 50 >= (SELECT SUM(approx_entries) FROM c)
"""
)
