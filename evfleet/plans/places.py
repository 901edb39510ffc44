"""Questions about where registered vehicles are.

* price_explained_by_area: how far price and area are related
* model_spread_across_cities: how evenly each model is spread over the cities
* vehicles_within_reach: vehicles near every place
* charging_sites: places that together have most vehicles near them

Stored rows are first counted by place (or by area), so what follows grows with
the number of different places and not with the number of vehicles.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from evfleet.operators.relational import count_by
from evfleet.plans.reports import IN_STATE
from evfleet.sources.tables import read_table

AREA_LEVELS = ("county", "city", "zip_code")
EARTH_RADIUS_KM = 6371.0

# ------------------------------------------------------------ price and area


def _square_over(total: Column, n: Column) -> Column:
    """total^2 / n to six decimal places, in steps that stay within 38 digits.

    With total = k n + r this is k^2 n + 2 k r + r (r / n).
    """
    n = n.cast("decimal(15,0)")
    k = F.floor(total / n).cast("decimal(13,0)")
    r = (total - k * n).cast("decimal(15,0)")
    whole = k * k * n + 2 * k * r
    return (whole.cast("decimal(32,0)") + (r * (r / n).cast("decimal(17,16)")).cast("decimal(32,6)")).cast("decimal(38,6)")


def price_explained_by_area(reg: DataFrame, min_rows: int = 10) -> DataFrame:
    """Share of the price variation that lies between areas, for three kinds of area.

    Priced rows (above zero) of all states count. For each of county, city
    and ZIP code, areas with fewer than ``min_rows`` of them are left out.
    ``explained`` is the variation of the areas' mean prices, weighted by their
    rows, over that of all prices: 0 if all areas have the same mean, 1 if price
    depends on the area alone, null if all prices are equal. ``by_chance`` is
    the share to expect if area did not matter.

    Counts, sums and sums of squares of the cents are exact and can be added
    up, so the rows are read once and combined by county, city and ZIP code.
    """
    cents = (F.col("base_msrp") * 100).cast("decimal(13,0)")
    cells = (
        reg.filter("base_msrp > 0")
        .groupBy(*AREA_LEVELS)
        .agg(F.count(F.lit(1)).alias("n"), F.sum(cents).alias("s"), F.sum(cents * cents).alias("q"))
    )
    sides = F.array(*(F.struct(F.lit(level).alias("area_level"), F.col(level).alias("area")) for level in AREA_LEVELS))
    total = [F.sum("n").alias("n"), F.sum("s").cast("decimal(28,0)").alias("s"), F.sum("q").cast("decimal(32,0)").alias("q")]
    areas = cells.select(F.inline(sides), "n", "s", "q").filter("area IS NOT NULL").groupBy("area_level", "area").agg(*total)
    own = areas.filter(F.col("n") >= min_rows).withColumn("own", _square_over(F.col("s"), F.col("n")))
    levels = own.groupBy("area_level").agg(F.count(F.lit(1)).alias("areas"), F.sum("own").alias("own"), *total)
    mean = _square_over(F.col("s"), F.col("n"))
    between, every = F.col("own") - mean, F.col("q") - mean
    shares = levels.select(
        F.col("area_level").alias("_level"),
        F.col("n").alias("vehicles"),
        "areas",
        (between / F.nullif(every, F.lit(0))).cast("decimal(7,6)").alias("explained"),
        ((F.col("areas") - 1).cast("decimal(20,0)") / (F.col("n") - 1).cast("decimal(20,0)")).cast("decimal(7,6)").alias("by_chance"),
    )
    names = reg.sparkSession.createDataFrame([(level,) for level in AREA_LEVELS], "area_level string")
    return names.join(shares, F.col("area_level") == F.col("_level"), "left").select(
        "area_level",
        *(F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ("vehicles", "areas")),
        "explained",
        "by_chance",
    )


def price_explained_by_area_at(spark: SparkSession, root: str) -> DataFrame:
    return price_explained_by_area(read_table(spark, root, "registrations"))


# --------------------------------------------------------- models and cities


def model_spread_across_cities(reg: DataFrame, state: str = IN_STATE) -> DataFrame:
    """Each make and model: vehicles, cities, main city, and how unevenly it is spread.

    ``unevenness`` is half the sum, over all cities, of the difference between
    the city's share of the model and its share of all vehicles. A city without
    the model adds its share of all vehicles; those shares sum to 1, so only
    the cities that have the model are looked at.
    """
    used = reg.filter(F.col("state") == state).dropna(subset=["city", "make", "model"])
    pairs = count_by(used, ["make", "model", "city"])
    cities = pairs.groupBy("city").agg(F.sum("n").alias("in_city"))
    usual = F.col("in_city") / cities.agg(F.sum("in_city")).scalar()
    own = F.sum("n").over(Window.partitionBy("make", "model"))
    shared = pairs.withColumn("vehicles", own).join(cities.select("city", usual.alias("usual")), "city")
    apart = F.abs(F.col("n") / F.col("vehicles") - F.col("usual")) - F.col("usual")
    return shared.groupBy("make", "model").agg(
        F.first("vehicles").alias("vehicles"),
        F.count(F.lit(1)).alias("cities"),
        F.min_by("city", F.struct(-F.col("n"), F.col("city"))).alias("top_city"),
        F.max("n").alias("top_city_vehicles"),
        ((1 + F.sum(apart)) / 2).alias("unevenness"),
    )


def model_spread_across_cities_at(spark: SparkSession, root: str) -> DataFrame:
    return model_spread_across_cities(read_table(spark, root, "registrations"))


# ------------------------------------------------------------ places in reach

PLACE = ["latitude", "longitude"]


def _distance_km(a: str, b: str) -> Column:
    """Great-circle distance of two places, each a struct column."""
    at = [[F.radians(F.col(f"{side}.{name}").cast("double")) for name in PLACE] for side in (a, b)]
    (lat1, lon1), (lat2, lon2) = at
    half = F.pow(F.sin((lat2 - lat1) / 2), 2) + F.cos(lat1) * F.cos(lat2) * F.pow(F.sin((lon2 - lon1) / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def _cell(edge: float) -> list[Column]:
    """Which cube of space, ``edge`` earth radii wide, a place lies in."""
    lat, lon = (F.radians(F.col(name).cast("double")) for name in PLACE)
    return [F.floor(x / edge) for x in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))]


def _edge(radius_km: float) -> float:
    """The straight line through the earth between two places just in reach, in earth radii."""
    return 2 * math.sin(min(radius_km / EARTH_RADIUS_KM, math.pi) / 2) + 1e-9


def counted_places(reg: DataFrame, radius_km: float) -> DataFrame:
    """Every place on the globe with its vehicles, and the cube of space (c0, c1, c2) it lies in."""
    valid = F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
    return count_by(reg.filter(valid), PLACE, "vehicles").select(
        F.struct(*PLACE).alias("place"), "vehicles", *(c.alias(f"c{i}") for i, c in enumerate(_cell(_edge(radius_km))))
    )


def places_in_reach(places: DataFrame, others: DataFrame, radius_km: float) -> DataFrame:
    """Pairs of places at most ``radius_km`` apart: place, near, and their vehicles.

    Both sides are ``counted_places``. Space is cut into cubes as wide as the
    reach, so a place is compared only with those in its own cube and the 26
    around it. Cubes know no poles and no 180th meridian. A cube with many
    places is a skewed join key, which Spark splits.
    """
    near = others.select(F.col("place").alias("near"), F.col("vehicles").alias("near_vehicles"), "c0", "c1", "c2")
    for i in range(3):
        near = near.withColumn(f"c{i}", F.explode(F.array(*(F.col(f"c{i}") + step for step in (-1, 0, 1)))))
    pairs = places.select("place", "vehicles", "c0", "c1", "c2").join(near, ["c0", "c1", "c2"])
    return pairs.drop("c0", "c1", "c2").filter(_distance_km("place", "near") <= radius_km)


def vehicles_within_reach(reg: DataFrame, radius_km: float = 25) -> DataFrame:
    """For every place: its vehicles, and those at most ``radius_km`` away, its own included."""
    places = counted_places(reg, radius_km)
    pairs = places_in_reach(places, places, radius_km)
    found = pairs.groupBy("place").agg(F.first("vehicles").alias("vehicles"), F.sum("near_vehicles").alias("reachable"))
    return found.select("place.*", "vehicles", "reachable")


def vehicles_within_reach_at(spark: SparkSession, root: str, radius_km: float = 25) -> DataFrame:
    return vehicles_within_reach(read_table(spark, root, "registrations"), radius_km)


def charging_sites(reg: DataFrame, sites: int = 20, radius_km: float = 25) -> DataFrame:
    """Places for chargers, chosen so that each adds most vehicles not yet in reach.

    Ties go to the smallest latitude, then longitude. Fewer than ``sites`` rows
    come back once every vehicle has a charger within ``radius_km``. What each
    place would add is summed once. A choice then takes the vehicles that it
    covers from the places near them, so no pair of places is looked at again
    and none is stored; only the chosen place reaches the driver.
    """
    places = counted_places(reg, radius_km).checkpoint()
    reach = places_in_reach(places, places, radius_km).groupBy("place").agg(F.sum("near_vehicles").alias("gain"))
    left = places.join(reach, "place").withColumn("open", F.lit(True)).checkpoint()
    chosen, covered = [], 0
    while len(chosen) < sites:
        best = left.filter("gain > 0").orderBy(F.desc("gain"), "place").select("place", "gain").first()
        if best is None:
            break
        covered += best.gain
        chosen.append((len(chosen) + 1, *best.place, best.gain, covered))
        site = F.struct(*(F.lit(v).cast("decimal(9,6)").alias(k) for k, v in zip(PLACE, best.place)))
        within = left.withColumn("_site", site).withColumn("_now", F.col("open") & (_distance_km("_site", "place") <= radius_km))
        lost = places_in_reach(left, within.filter("_now"), radius_km).groupBy("place").agg(F.sum("near_vehicles").alias("lost"))
        left = within.join(lost, "place", "left").select(
            "place", "vehicles", "c0", "c1", "c2",
            (F.col("gain") - F.coalesce("lost", F.lit(0))).alias("gain"),
            (F.col("open") & ~F.col("_now")).alias("open"),
        ).checkpoint()
    schema = "site int, latitude decimal(9,6), longitude decimal(9,6), newly_covered long, covered long"
    return reg.sparkSession.createDataFrame(chosen, schema)


def charging_sites_at(spark: SparkSession, root: str, sites: int = 20, radius_km: float = 25) -> DataFrame:
    return charging_sites(read_table(spark, root, "registrations"), sites, radius_km)
