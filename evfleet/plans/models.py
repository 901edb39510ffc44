"""Learned fills for missing prices, vehicle types and ranges.

Each model is a back-off table of group statistics over the vehicle
attributes (make, model, year, type or range): the most specific group
with enough training rows predicts. Rows whose id is divisible by five are
held out of training and always predicted, so the quality of every model
is measured on rows it has not seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evfleet.operators.impute import fit_levels, fit_vote_levels, median_stat, predict_levels
from evfleet.schema import EV_TYPES
from evfleet.sources.tables import read_table

HOLDOUT = 5


def _held_out() -> F.Column:
    return F.col("id") % HOLDOUT == 0


def _range_band() -> F.Column:
    """Electric range in 25-mile bands (NULL and 0 are bands of their own)."""
    return F.floor(F.col("electric_range") / 25)


MSRP_LEVELS = (
    ("make", "model", "model_year", "ev_type"),
    ("make", "model", "model_year"),
    ("make", "model"),
    ("make",),
    (),
)


def msrp_imputation(reg: DataFrame) -> DataFrame:
    """Predicted list price for held-out rows and rows without a price."""
    train = reg.filter((F.col("base_msrp") > 0) & ~_held_out())
    tables = fit_levels(train, "base_msrp", MSRP_LEVELS, median_stat)
    targets = reg.filter(_held_out() | F.col("base_msrp").isNull() | (F.col("base_msrp") == 0))
    pred = predict_levels(targets, tables, MSRP_LEVELS, min_rows=3, name="_p")
    value = F.greatest(F.coalesce(F.col("_p"), F.lit(0.0)), F.lit(0.0))
    return pred.select("id", value.cast("decimal(12,2)").alias("predicted_msrp"))


def msrp_imputation_at(spark: SparkSession, root: str) -> DataFrame:
    return msrp_imputation(read_table(spark, root, "registrations"))


EV_TYPE_LEVELS = (
    ("make", "model", "model_year", "_band"),
    ("make", "model", "_band"),
    ("make", "model"),
    ("make", "_band"),
    ("_band",),
    (),
)


def ev_type_inference(reg: DataFrame) -> DataFrame:
    """Predicted vehicle type for held-out rows and rows without one."""
    rows = reg.withColumn("_band", _range_band())
    train = rows.filter(F.col("ev_type").isin(*EV_TYPES) & ~_held_out())
    tables = fit_vote_levels(train, "ev_type", EV_TYPE_LEVELS)
    targets = rows.filter(_held_out() | F.col("ev_type").isNull())
    pred = predict_levels(targets, tables, EV_TYPE_LEVELS, min_rows=1, name="_p")
    value = F.coalesce(F.col("_p"), F.lit(EV_TYPES[0]))
    return pred.select("id", value.alias("predicted_ev_type"))


def ev_type_inference_at(spark: SparkSession, root: str) -> DataFrame:
    return ev_type_inference(read_table(spark, root, "registrations"))


RANGE_LEVELS = (
    ("make", "model", "model_year", "ev_type"),
    ("make", "model", "ev_type"),
    ("make", "model"),
    ("make", "ev_type"),
    ("ev_type",),
    (),
)


def electric_range_imputation(reg: DataFrame) -> DataFrame:
    """Predicted electric range for held-out rows and rows never researched."""
    train = reg.filter((F.col("electric_range") > 0) & ~_held_out())
    tables = fit_levels(train, "electric_range", RANGE_LEVELS, median_stat)
    targets = reg.filter(
        _held_out() | F.col("electric_range").isNull() | (F.col("electric_range") == 0)
    )
    pred = predict_levels(targets, tables, RANGE_LEVELS, min_rows=2, name="_p")
    value = F.greatest(F.round(F.coalesce(F.col("_p"), F.lit(0.0))), F.lit(0.0))
    return pred.select("id", value.cast("int").alias("predicted_range"))


def electric_range_imputation_at(spark: SparkSession, root: str) -> DataFrame:
    return electric_range_imputation(read_table(spark, root, "registrations"))
