"""Household jobs on the small tables and on the odd copy (nulls, repeats)."""

import pytest

from hearth.plans import cleaning, profiling


@pytest.fixture(params=["sf0001", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_null_counts_cover_every_column(spark, data_dir):
    out = profiling.null_counts(spark, data_dir)
    assert out.count() == len(spark.read.parquet(data_dir + "/consumer_hh.parquet").columns)


def test_profile_counts(spark, data_dir):
    prof = profiling.profile_household_table(spark, data_dir).collect()
    n = spark.read.parquet(data_dir + "/consumer_hh.parquet").count()
    assert all(r["n_rows"] == n for r in prof)
    assert all(r["null_count"] <= n for r in prof)


def test_distinct_values_sum_to_rows(spark, data_dir):
    n = spark.read.parquet(data_dir + "/consumer_hh.parquet").count()
    out = profiling.distinct_values(spark, data_dir).groupBy("column_name").sum("n").collect()
    assert all(r[1] == n for r in out)


def test_index_categories_dense(spark, data_dir):
    out = cleaning.index_categories(spark, data_dir).collect()
    by_col = {}
    for r in out:
        by_col.setdefault(r["column_name"], []).append(r["idx"])
    for idx in by_col.values():
        assert sorted(idx) == list(range(len(idx)))
