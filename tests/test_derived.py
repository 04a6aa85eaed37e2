"""Derived household tables: factors, scorecard, prospects and the upgraded spend model."""

import numpy as np
import pytest
from hearth.plans import factors, prospects, scorecard
from pyspark.sql import functions as F


def test_factors_are_eigenvectors_and_ignore_units(spark, sf0001, tmp_path):
    found = factors.household_factors(spark, sf0001, components=5, top=400, out_dir=f"{tmp_path}/run").collect()
    weights = {}
    for r in found:
        weights.setdefault(r["component"], {})[r["column_name"]] = r["loading"]
    for w in weights.values():
        assert sum(v * v for v in w.values()) == pytest.approx(1)
        assert max(w.values(), key=abs) > 0
    at = np.array([r["factors"] for r in spark.read.parquet(f"{tmp_path}/run/coordinates").collect()])
    assert np.allclose(at.mean(axis=0), 0, atol=1e-8)
    share = {r["component"]: r["variance_ratio"] for r in found}
    assert np.allclose(at.var(axis=0, ddof=1) / len(weights[1]), [share[i + 1] for i in range(5)])
    assert not {"F3471", "F7504", "F10952", "hh_id", "F2230"} & set(weights[1])

    table = spark.read.parquet(f"{sf0001}/consumer_hh.parquet")
    table.withColumn("F14592", F.col("F14592") * 100).write.parquet(f"{tmp_path}/cents/consumer_hh.parquet")
    spark.read.parquet(f"{sf0001}/verticals.parquet").write.parquet(f"{tmp_path}/cents/verticals.parquet")
    cents = factors.household_factors(spark, f"{tmp_path}/cents", components=2, top=3).collect()
    first = [r for r in found if r["component"] <= 2 and r["rank"] <= 3]
    assert [(r["column_name"], round(r["loading"], 6)) for r in sorted(cents)] == [(r["column_name"], round(r["loading"], 6)) for r in sorted(first)]


def test_camera_likelihood_ranks_buyers_first(spark, sf001):
    found = prospects.camera_purchase_likelihood(spark, sf001)
    assert found.count() == spark.read.parquet(f"{sf001}/consumer_hh.parquet").count()
    test = found.where("side = 'test' AND F1009 IS NOT NULL").toPandas()
    buyers, others = (test.loc[test["F1009"] == v, "likelihood"].to_numpy() for v in (1, 0))
    ahead = (buyers[:, None] > others).mean() + (buyers[:, None] == others).mean() / 2
    assert ahead >= 0.75
    assert test["likelihood"].mean() == pytest.approx(test["F1009"].mean(), abs=0.05)
