"""Learned fills meet their quality bars on held-out rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from evfleet.plans import models
from evfleet.schema import EV_TYPES
from evfleet.sources.tables import read_table


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_models_quality_and_coverage(spark, request, which):
    root = request.getfixturevalue(which)
    reg = read_table(spark, root, "registrations")
    msrp = models.msrp_imputation(reg)
    want = reg.filter((F.col("id") % 5 == 0) | F.col("base_msrp").isNull() | (F.col("base_msrp") == 0))
    assert msrp.count() == want.count() == msrp.select("id").distinct().count()
    assert msrp.filter(F.col("predicted_msrp").isNull() | (F.col("predicted_msrp") < 0)).count() == 0
    rel = msrp.join(reg, "id").filter("base_msrp > 0").select(
        F.percentile(F.abs(F.col("predicted_msrp") - F.col("base_msrp")) / F.col("base_msrp"), 0.5)
    ).first()[0]
    assert rel <= 0.10

    ev = models.ev_type_inference(reg)
    assert ev.count() == reg.filter((F.col("id") % 5 == 0) | F.col("ev_type").isNull()).count()
    assert ev.filter(~F.col("predicted_ev_type").isin(*EV_TYPES)).count() == 0
    acc = ev.join(reg, "id").filter("ev_type is not null").select(
        F.avg((F.col("predicted_ev_type") == F.col("ev_type")).cast("double"))).first()[0]
    assert acc >= 0.95

    rng = models.electric_range_imputation(reg)
    assert rng.count() == reg.filter(
        (F.col("id") % 5 == 0) | F.col("electric_range").isNull() | (F.col("electric_range") == 0)).count()
    assert rng.filter(F.col("predicted_range").isNull() | (F.col("predicted_range") < 0)).count() == 0
    mae = rng.join(reg, "id").filter("electric_range > 0").select(
        F.avg(F.abs(F.col("predicted_range") - F.col("electric_range")))).first()[0]
    assert mae <= 15
