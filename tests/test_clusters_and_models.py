"""Clusters, saved segments and scoring, checked against what defines them."""

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from hearth.operators import households
from hearth.plans import  profiling


@pytest.fixture
def vectors(spark):
    """Random vectors that all lie in one task."""
    rows = [(i, x) for i, x in enumerate(np.random.default_rng(3).normal(size=(900, 4)).tolist())]
    return spark.createDataFrame(rows, "id int, x array<double>").select("id", array_to_vector("x").alias("v")).coalesce(1).cache()


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_roles_split_every_column(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    households = spark.read.parquet(f"{data_dir}/consumer_hh.parquet")
    out = profiling.split_by_role(spark, data_dir)
    lengths = out.selectExpr("size(numbers) AS a", "size(categories) AS b").distinct().collect()
    assert len(lengths) == 1 and lengths[0]["a"] + lengths[0]["b"] == len(households.columns) - 3
    assert out.count() == households.count()


@pytest.mark.parametrize("rows", [2, 150_000])
def test_another_part_is_used_only_on_request(spark, rows):
    table = spark.range(rows).selectExpr("concat('part-0000', 7 + id % 2, '-a.csv') AS src_file")
    assert households.choose_part(table, 490, or_lowest=True) == 7
    assert households.choose_part(table, 8, or_lowest=True) == 8
    with pytest.raises(ValueError, match="490"):
        households.choose_part(table, 490, or_lowest=False)
