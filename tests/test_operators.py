"""Operator behaviour on small hand-made tables, including odd rows."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from hearth.functions.columns import encode_flag, parse_decimal, seeded_uniform
from hearth.operators import  profiling


def test_roles_by_mean(spark):
    df = spark.createDataFrame([("1", -1, 0), ("x", 1, 0), ("3", None, 0), (None, None, 0)], "a string, b int, c int")
    roles = {r["column_name"]: r for r in profiling.infer_column_roles(df, exclude=()).collect()}
    assert roles["a"]["mean"] == 2 and roles["a"]["role"] == "numeric"
    assert roles["b"]["role"] == "categorical"
    assert roles["c"]["role"] == "categorical"


def test_flag_encoding_and_decimal_parsing(spark):
    # Made-up cells, including dirty tokens and spend text.
    df = spark.createDataFrame([("Y", " 12.5 "), ("U", "1,234.50"), (None, "n/a"), ("y", ""), (" Y", None)], "f string, s string")
    out = df.select(encode_flag(F.col("f")).alias("e"), parse_decimal(F.col("s")).alias("p")).collect()
    assert [r["e"] for r in out] == [1.0, 0.0, 0.5, 0.5, 0.5]
    assert [r["p"] for r in out] == [12.5, None, None, None, None]


def test_null_counts_and_classes_with_odd_names(spark):
    df = spark.createDataFrame([(1.0, "a"), (float("nan"), None), (None, "a")], "`x.y` double, `a b` string")
    nulls = {r["column_name"]: r["null_count"] for r in profiling.null_counts(df).collect()}
    assert nulls == {"x.y": 2, "a b": 1}
    classes = {r["column_name"]: r["n_distinct"] for r in profiling.distinct_count(df).collect()}
    assert classes["a b"] == 2


def test_profile_one_pass_matches_parts(spark):
    df = spark.createDataFrame([(0, "Y"), (0, "U"), (3, None), (None, "Y")], "n int, t string")
    prof = {r["column_name"]: r for r in profiling.profile_table(df).collect()}
    assert prof["n"]["zero_count"] == 2 and prof["n"]["n_distinct"] == 3 and prof["n"]["min"] == "0"
    assert prof["t"]["y_count"] == 2 and prof["t"]["u_count"] == 1 and prof["t"]["zero_count"] is None
    assert prof["t"]["max"] == "Y"


def test_mean_imputation_keeps_mean(spark):
    df = spark.createDataFrame([(1.0,), (None,), (float("nan"),), (3.0,)], "v double")
    fit = profiling.mean_imputation_fit(df, ["v"]).first()
    assert fit["fill_value"] == 2 and fit["n_filled"] == 2
    filled = profiling.apply_mean_imputation(df, {"v": 2.0})
    assert [r["v"] for r in filled.collect()] == [1.0, 2.0, 2.0, 3.0]


def test_seeded_uniform_range(spark):
    df = spark.range(2000).select(seeded_uniform(3, F.col("id")).alias("u"))
    lo, hi = df.agg(F.min("u"), F.max("u")).first()
    assert 0.0 <= lo and hi < 1.0
