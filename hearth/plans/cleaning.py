"""Cleaning, imputation, validation, splitting and sampling jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.functions.columns import encode_flag, parse_decimal, sql_name
from hearth.operators import profiling, quality, themes
from hearth.operators.ranges import lower_median
from hearth.sources.tables import read_dictionary_table, read_households
from hearth.workspace import run_dir

# Columns the supervised jobs keep, in order; F3926 is the spend text label.
MODEL_INPUT_COLUMNS = ("hh_id", "F14593", "F3464", "F3473", "F9268", "F5558", "F7504", "F10710", "F10952", "F3926")
# The four coded predictors of both supervised models, and the class label.
PREDICTORS = ("F9268", "F7504", "F10710", "F10952")
CLASS_LABEL = "F14593"
SPEND_LABEL = "F3926"
# Unknown pet status is written as 'U'.
PET_UNKNOWN = "U"


def clean_records(hh: DataFrame) -> DataFrame:
    """Drop rows lacking F5558, fill unknown pet status and parse the spend text.

    F3471 is dropped: its codes contradict the dictionary's description.
    """
    return (
        hh.drop("F3471")
        .filter(F.col("F5558").isNotNull())
        .withColumn("F9268", F.coalesce(F.col("F9268"), F.lit(PET_UNKNOWN)))
        .withColumn(SPEND_LABEL, parse_decimal(F.col(SPEND_LABEL)))
    )


def clean_model_input(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_records(read_households(spark, data_dir)).select(*MODEL_INPUT_COLUMNS)


def prepare_theme_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    hh = read_households(spark, data_dir)
    dic = read_dictionary_table(spark, data_dir)
    scores = themes.theme_columns(dic, hh, themes.LIFESTYLE, "score")
    flags = themes.theme_columns(dic, hh, themes.LIFESTYLE, "flag")
    return themes.theme_matrix(hh, scores, flags)


def impute_means(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit mean imputation for every numeric column and write the imputed table.

    The fit is one pass; the fill values (one per column) are the model and are
    applied in place as one projection when the imputed table is written.
    """
    hh = read_households(spark, data_dir)
    cols = profiling.numeric_columns(hh, exclude=("hh_id",))
    fit = profiling.mean_imputation_fit(hh, cols).cache()
    fills = {r["column_name"]: r["fill_value"] for r in fit.collect()}
    target = out_dir or run_dir(spark, "impute_means")
    profiling.apply_mean_imputation(hh, fills).write.parquet(f"{target}/imputed")
    fit.write.parquet(f"{target}/fill_values")
    fit.unpersist()
    return spark.read.parquet(f"{target}/fill_values")


def scale_by_stddev(spark: SparkSession, data_dir: str) -> DataFrame:
    hh = read_households(spark, data_dir)
    dic = read_dictionary_table(spark, data_dir)
    scores = themes.theme_columns(dic, hh, themes.LIFESTYLE, "score")
    return themes.scale_by_population_stddev(hh, scores, themes.LIFESTYLE_UNKNOWN_FILL)


def jitter_columns(spark: SparkSession, data_dir: str, seed: int = 7) -> DataFrame:
    """Photography codes spread for scatter plots: flag and purchase columns plus seeded noise."""
    hh = read_households(spark, data_dir)
    keys = [F.col("hh_id"), F.col("src_file")]
    return hh.select(
        "hh_id",
        "src_file",
        quality.jitter(encode_flag(F.col("F4873")), 0.0, seed, "F4873", keys).alias("f4873_j"),
        quality.jitter(F.col("F1009").cast("double"), 0.05, seed, "F1009", keys).alias("f1009_j"),
        quality.jitter(encode_flag(F.col("F8867")), -0.05, seed, "F8867", keys).alias("f8867_j"),
    )


def validate_lifestyle_values(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quarantine lifestyle cells outside their code domain; keep the clean rows.

    Offending cells go to the quarantine table and rows without any to the clean
    table. Cells are only listed for rows that have some.
    """
    hh = read_households(spark, data_dir)
    dic = read_dictionary_table(spark, data_dir)
    scores = themes.theme_columns(dic, hh, themes.LIFESTYLE, "score")
    flags = themes.theme_columns(dic, hh, themes.LIFESTYLE, "flag")
    bad = themes.has_violation(scores, flags)
    target = out_dir or run_dir(spark, "validate_lifestyle_values")
    quarantine = hh.where(bad).select("hh_id", "src_file", F.explode(themes.lifestyle_violations(scores, flags)).alias("v")).select(
        "hh_id", "src_file", "v.column_name", "v.value"
    )
    quarantine.write.parquet(f"{target}/quarantine")
    hh.where(~bad).write.parquet(f"{target}/clean")
    return spark.read.parquet(f"{target}/quarantine")


def index_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category-to-index maps: most frequent value first, ties by code point order.

    The same order a frequency-ordered string indexer uses. The five coded
    columns are unpivoted, counted per (column, value) with map-side partial
    aggregation, and ranked within each column -- a window over a column's
    distinct values only, never over rows.
    """
    hh = clean_records(read_households(spark, data_dir))
    cols = list(PREDICTORS) + [CLASS_LABEL]
    args = ", ".join(f"'{c}', CAST({sql_name(c)} AS STRING)" for c in cols)
    counts = (
        hh.selectExpr(f"stack({len(cols)}, {args}) AS (column_name, value)")
        .filter(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n"))
    )
    from pyspark.sql.window import Window

    w = Window.partitionBy("column_name").orderBy(F.col("n").desc(), F.col("value").asc())
    return counts.withColumn("idx", (F.row_number().over(w) - 1).cast("int"))


def train_test_split(spark: SparkSession, data_dir: str, seed: int = 42, train_share: float = 0.7) -> DataFrame:
    hh = read_households(spark, data_dir)
    return quality.assign_split(hh.select("hh_id", "src_file"), seed, train_share)


def spend_baseline_mae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of always predicting the lower median spend."""
    spend = clean_records(read_households(spark, data_dir)).select(F.col(SPEND_LABEL).alias("v"))
    n, median = lower_median(spend, "v")
    mae = spend.agg(F.avg(F.abs(F.col("v") - F.lit(median))).alias("mae"))
    return mae.select(F.lit(n).cast("bigint").alias("n"), F.lit(median).cast("double").alias("median"), F.col("mae").cast("double"))


def density_stratified_sample(spark: SparkSession, data_dir: str, seed: int = 11, fraction: float = 0.01,
                              out_dir: str | None = None) -> DataFrame:
    """A seeded sample with the same fraction from every density code, written with all columns."""
    hh = read_households(spark, data_dir)
    sample = quality.keep_fraction(hh, seed, fraction, keys=("hh_id", "src_file"))
    target = out_dir or run_dir(spark, "density_stratified_sample")
    sample.write.parquet(f"{target}/sample")
    return spark.read.parquet(f"{target}/sample").select("hh_id", "src_file", "F7504")
