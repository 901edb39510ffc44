"""The six business reports on the registration table, and related views.

1. top_counties               in-state counties by vehicle count
2. top_models_per_city        the most common make and model per city
3. range_by_ev_type           electric range of battery-electric vs hybrid
4. msrp_by_zip                price statistics per ZIP code
5. top_utilities              utilities by vehicles served
6. top_counties_per_utility   each utility's main counties

'Unknown' labels NULL in three different ways, following the report SQL:
top_counties and top_utilities group by the stored value and label the
NULL group afterwards (so NULL and a literal 'Unknown' give two rows);
top_counties_per_utility labels before grouping (so they merge);
top_models_per_city filters NULLs out first.

Where there is one, a ``*_SQL`` constant states the same result in plain SQL over a table
named ``registrations``; the tests run it in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from evfleet.operators.relational import (
    count_by,
    exact_percentiles,
    label_nulls,
    nest_by_group,
    rounded_integer_mean,
    rounded_mean,
    to_cents,
    top_k,
    top_n_per_group,
)
from evfleet.schema import EV_TYPES
from evfleet.sources.tables import read_table

IN_STATE = "WA"


def _registrations(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "registrations")


# ---------------------------------------------------------------- report 1


def top_counties(reg: DataFrame, n: int = 20, state: str = IN_STATE) -> DataFrame:
    """Counties of in-state rows by vehicle count, first ``n``.

    Groups by the stored county, then shows the NULL group as 'Unknown'.
    """
    counted = count_by(reg.filter(F.col("state") == state), ["county"], "ev_count")
    labelled = counted.select(label_nulls("county").alias("county"), "ev_count")
    return top_k(labelled, [F.col("ev_count").desc(), F.col("county").asc()], n)


def top_counties_at(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    return top_counties(_registrations(spark, root), n)


TOP_COUNTIES_SQL = """
SELECT COALESCE(county, 'Unknown') AS county, ev_count
FROM (SELECT county, COUNT(*) AS ev_count FROM registrations
      WHERE state = 'WA' GROUP BY county) AS g
ORDER BY ev_count DESC, COALESCE(county, 'Unknown') ASC
LIMIT 20
"""

# ---------------------------------------------------------------- report 2


def _models_per_city(reg: DataFrame, n: int, state: str) -> DataFrame:
    base = reg.filter(
        (F.col("state") == state)
        & F.col("city").isNotNull()
        & F.col("make").isNotNull()
        & F.col("model").isNotNull()
    )
    counted = count_by(base, ["city", "make", "model"], "n")
    order = [F.col("n").desc(), F.col("make").asc(), F.col("model").asc()]
    return top_n_per_group(counted, ["city"], order, n, rank_col="rank")


def top_models_per_city(reg: DataFrame, n: int = 5, state: str = IN_STATE) -> DataFrame:
    """The ``n`` most common (make, model) of every in-state city."""
    ranked = _models_per_city(reg, n, state)
    return ranked.select("city", "make", "model", "n").orderBy(
        F.col("city"), F.col("n").desc(), F.col("make"), F.col("model")
    )


def top_models_per_city_at(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    return top_models_per_city(_registrations(spark, root), n)


def top_models_per_city_nested(reg: DataFrame, n: int = 5, state: str = IN_STATE) -> DataFrame:
    """The same ranking as one row per city holding its ordered list."""
    ranked = _models_per_city(reg, n, state)
    return nest_by_group(ranked, "city", "rank", ["make", "model", "n"], "models")


def top_models_per_city_nested_at(spark: SparkSession, root: str) -> DataFrame:
    return top_models_per_city_nested(_registrations(spark, root))


# ---------------------------------------------------------------- report 3


def range_by_ev_type(reg: DataFrame) -> DataFrame:
    """Count, exact mean (to cents) and interpolated median of the range.

    All states; rows with a range and one of the two vehicle-type labels.
    """
    base = reg.filter(F.col("electric_range").isNotNull() & F.col("ev_type").isin(*EV_TYPES))
    return (
        base.groupBy("ev_type")
        .agg(
            F.count(F.lit(1)).alias("vehicles"),
            rounded_integer_mean("electric_range", 10).alias("avg_electric_range"),
            F.percentile(F.col("electric_range").cast("double"), 0.5).alias("median_range"),
        )
        .orderBy("ev_type")
    )


def range_by_ev_type_at(spark: SparkSession, root: str) -> DataFrame:
    return range_by_ev_type(_registrations(spark, root))


RANGE_BY_EV_TYPE_SQL = """
SELECT ev_type, COUNT(*) AS vehicles,
       ((((2 * SUM(electric_range)::HUGEINT * 100 + COUNT(*)) // (2 * COUNT(*)))::DECIMAL(20,0)
         * 0.01)::DECIMAL(10,2)) AS avg_electric_range,
       quantile_cont(electric_range::DOUBLE, 0.5) AS median_range
FROM registrations
WHERE electric_range IS NOT NULL
  AND ev_type IN ('Battery Electric Vehicle (BEV)', 'Plug-in Hybrid Electric Vehicle (PHEV)')
GROUP BY ev_type ORDER BY ev_type
"""

# ---------------------------------------------------------------- report 4


def msrp_by_zip_all_groups(reg: DataFrame, min_rows: int = 10) -> DataFrame:
    """Price statistics of every ZIP code with at least ``min_rows`` prices.

    Mean, median and 90th percentile, each exact and rounded half away from
    zero to cents. Zero prices count; all states.
    """
    base = reg.filter(F.col("base_msrp").isNotNull() & F.col("zip_code").isNotNull())
    stats = base.groupBy("zip_code").agg(
        F.count(F.lit(1)).alias("n"),
        rounded_mean("base_msrp", 12).alias("avg_msrp"),
        exact_percentiles("base_msrp", [0.5, 0.9]).alias("_p"),
    )
    return stats.filter(F.col("n") >= min_rows).select(
        "zip_code",
        "n",
        "avg_msrp",
        to_cents(F.col("_p")[0]).alias("median_msrp"),
        to_cents(F.col("_p")[1]).alias("p90_msrp"),
    )


def msrp_by_zip_all_groups_at(spark: SparkSession, root: str) -> DataFrame:
    return msrp_by_zip_all_groups(_registrations(spark, root))


def msrp_by_zip(reg: DataFrame, top: int = 50, min_rows: int = 10) -> DataFrame:
    """The ``top`` ZIP codes by rounded mean price, ties by ZIP ascending."""
    stats = msrp_by_zip_all_groups(reg, min_rows)
    return top_k(stats, [F.col("avg_msrp").desc(), F.col("zip_code").asc()], top)


def msrp_by_zip_at(spark: SparkSession, root: str) -> DataFrame:
    return msrp_by_zip(_registrations(spark, root))


MSRP_BY_ZIP_ALL_GROUPS_SQL = """
SELECT zip_code, COUNT(*) AS n,
       ((((2 * SUM(base_msrp * 100)::HUGEINT + COUNT(*)) // (2 * COUNT(*)))::DECIMAL(20,0)
         * 0.01)::DECIMAL(12,2)) AS avg_msrp,
       quantile_cont(base_msrp::DOUBLE, 0.5)::DECIMAL(20,4)::DECIMAL(12,2) AS median_msrp,
       quantile_cont(base_msrp::DOUBLE, 0.9)::DECIMAL(20,4)::DECIMAL(12,2) AS p90_msrp
FROM registrations
WHERE base_msrp IS NOT NULL AND zip_code IS NOT NULL
GROUP BY zip_code HAVING COUNT(*) >= 10
"""

MSRP_BY_ZIP_SQL = (
    "SELECT * FROM ("
    + MSRP_BY_ZIP_ALL_GROUPS_SQL
    + ") AS s ORDER BY avg_msrp DESC, zip_code ASC LIMIT 50"
)

# ---------------------------------------------------------------- report 5a


def top_utilities(reg: DataFrame, n: int = 20) -> DataFrame:
    """Utility strings by vehicle count, first ``n``; never split on '||'."""
    counted = count_by(reg, ["electric_utility"], "ev_count")
    labelled = counted.select(label_nulls("electric_utility").alias("electric_utility"), "ev_count")
    return top_k(labelled, [F.col("ev_count").desc(), F.col("electric_utility").asc()], n)


def top_utilities_at(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    return top_utilities(_registrations(spark, root), n)


TOP_UTILITIES_SQL = """
SELECT COALESCE(electric_utility, 'Unknown') AS electric_utility, ev_count
FROM (SELECT electric_utility, COUNT(*) AS ev_count FROM registrations
      GROUP BY electric_utility) AS g
ORDER BY ev_count DESC, COALESCE(electric_utility, 'Unknown') ASC
LIMIT 20
"""

# ---------------------------------------------------------------- report 5b


def _counties_per_utility(reg: DataFrame, n: int) -> DataFrame:
    labelled = reg.select(
        label_nulls("electric_utility").alias("electric_utility"),
        label_nulls("county").alias("county"),
    )
    counted = count_by(labelled, ["electric_utility", "county"], "n")
    order = [F.col("n").desc(), F.col("county").asc()]
    return top_n_per_group(counted, ["electric_utility"], order, n, rank_col="rank")


def top_counties_per_utility(reg: DataFrame, n: int = 5) -> DataFrame:
    """Each utility's ``n`` counties with most vehicles ('Unknown' merged)."""
    ranked = _counties_per_utility(reg, n)
    return ranked.select("electric_utility", "county", "n").orderBy(
        F.col("electric_utility"), F.col("n").desc(), F.col("county")
    )


def top_counties_per_utility_at(spark: SparkSession, root: str) -> DataFrame:
    return top_counties_per_utility(_registrations(spark, root))


def top_counties_per_utility_nested(reg: DataFrame, n: int = 5) -> DataFrame:
    """The same ranking as one row per utility holding its ordered list."""
    ranked = _counties_per_utility(reg, n)
    return nest_by_group(ranked, "electric_utility", "rank", ["county", "n"], "counties")


def top_counties_per_utility_nested_at(spark: SparkSession, root: str) -> DataFrame:
    return top_counties_per_utility_nested(_registrations(spark, root))


# ------------------------------------------------------- related breakdowns


def utility_share_by_county(reg: DataFrame) -> DataFrame:
    """Share of each county's vehicles served by each utility string.

    One shuffle: pair counts are aggregated, then the county total comes
    from a window over the (small) aggregated pairs of the same county.
    """
    labelled = reg.select(
        label_nulls("county").alias("county"),
        label_nulls("electric_utility").alias("electric_utility"),
    )
    pairs = count_by(labelled, ["county", "electric_utility"], "n")
    total = F.sum("n").over(Window.partitionBy("county"))
    return pairs.select(
        "county",
        "electric_utility",
        "n",
        total.alias("county_total"),
        (F.col("n") / total).cast("double").alias("share"),
    )


def utility_share_by_county_at(spark: SparkSession, root: str) -> DataFrame:
    return utility_share_by_county(_registrations(spark, root))


UTILITY_SHARE_BY_COUNTY_SQL = """
WITH p AS (
  SELECT COALESCE(county, 'Unknown') AS county,
         COALESCE(electric_utility, 'Unknown') AS electric_utility, COUNT(*) AS n
  FROM registrations GROUP BY 1, 2
)
SELECT county, electric_utility, n, SUM(n) OVER (PARTITION BY county) AS county_total,
       n::DOUBLE / SUM(n) OVER (PARTITION BY county) AS share
FROM p
"""


def registrations_by_model_year(reg: DataFrame) -> DataFrame:
    """Vehicles per (model_year, ev_type) with the exact mean positive range."""
    ranged = F.when(F.col("electric_range") > 0, F.col("electric_range"))
    return reg.groupBy("model_year", "ev_type").agg(
        F.count(F.lit(1)).alias("vehicles"),
        F.count(ranged).alias("ranged"),
        rounded_integer_mean(ranged, 10).alias("avg_range"),
    )


def registrations_by_model_year_at(spark: SparkSession, root: str) -> DataFrame:
    return registrations_by_model_year(_registrations(spark, root))


REGISTRATIONS_BY_MODEL_YEAR_SQL = """
SELECT model_year, ev_type, COUNT(*) AS vehicles,
       COUNT(*) FILTER (WHERE electric_range > 0) AS ranged,
       CASE WHEN COUNT(*) FILTER (WHERE electric_range > 0) > 0 THEN
         ((((2 * (SUM(electric_range) FILTER (WHERE electric_range > 0))::HUGEINT * 100
             + COUNT(*) FILTER (WHERE electric_range > 0))
            // (2 * COUNT(*) FILTER (WHERE electric_range > 0)))::DECIMAL(20,0) * 0.01)::DECIMAL(10,2))
       END AS avg_range
FROM registrations GROUP BY model_year, ev_type
"""


def out_of_state_registrations(reg: DataFrame, state: str = IN_STATE) -> DataFrame:
    """Rows the in-state reports leave out, by stored state value."""
    outside = reg.filter(~F.col("state").eqNullSafe(F.lit(state)))
    return outside.groupBy("state").agg(
        F.count(F.lit(1)).alias("vehicles"),
        F.count(F.when(F.col("base_msrp") > 0, 1)).alias("priced"),
    )


def out_of_state_registrations_at(spark: SparkSession, root: str) -> DataFrame:
    return out_of_state_registrations(_registrations(spark, root))


OUT_OF_STATE_REGISTRATIONS_SQL = """
SELECT state, COUNT(*) AS vehicles, COUNT(*) FILTER (WHERE base_msrp > 0) AS priced
FROM registrations WHERE state IS DISTINCT FROM 'WA' GROUP BY state
"""
