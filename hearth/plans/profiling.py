"""Profiling jobs over the household table.

Each job takes the Spark session and the folder holding the tables and
returns a DataFrame; none of them runs more than two passes over the table,
however wide it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.functions.columns import sql_name
from hearth.operators import profiling, themes
from hearth.sources.tables import read_dictionary_table, read_households
from hearth.workspace import run_dir

# The coded columns the supervised models use, plus the one they drop.
MODEL_CODE_COLUMNS = ("F14593", "F9268", "F5558", "F7504", "F10710", "F10952", "F3471")


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.table_shape(read_households(spark, data_dir))


def schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.schema_report(spark, read_households(spark, data_dir))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.null_counts(read_households(spark, data_dir))


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.describe_columns(read_households(spark, data_dir))


def distinct_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.distinct_count(read_households(spark, data_dir))


def distinct_values(spark: SparkSession, data_dir: str, columns=MODEL_CODE_COLUMNS) -> DataFrame:
    return profiling.distinct_values(read_households(spark, data_dir), list(columns))


def coordinate_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.coordinate_bounds(read_households(spark, data_dir))


def infer_column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.infer_column_roles(read_households(spark, data_dir), exclude=("loc",))


def profile_household_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.profile_table(read_households(spark, data_dir))


def missing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    hh = read_households(spark, data_dir)
    return themes.missing_by_theme(hh, read_dictionary_table(spark, data_dir))


def sentinel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    hh = read_households(spark, data_dir)
    dic = read_dictionary_table(spark, data_dir)
    scores = themes.theme_columns(dic, hh, themes.LIFESTYLE, "score")
    flags = themes.theme_columns(dic, hh, themes.LIFESTYLE, "flag")
    return themes.sentinel_counts(hh, scores, flags)


def preview_rows(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` records by (hh_id, src_file): a bounded top-k, not a full sort."""
    hh = read_households(spark, data_dir)
    cols = ["hh_id", "src_file", "loc", "F3753", "F7504", "F14592", "F14593"]
    return hh.select(*cols).orderBy("hh_id", "src_file").limit(int(n))


def duplicate_households(spark: SparkSession, data_dir: str) -> DataFrame:
    """Households held by two or more records: copies, files and distinct versions.

    Each record is reduced to (hh_id, src_file, fingerprint) before the shuffle,
    where the fingerprint is an MD5 of the record's JSON form without src_file
    (null fields are omitted from the JSON, so null equals null and differs from
    any value). Only these narrow rows are shuffled, never whole records.
    """
    from hearth.operators.quality import duplicate_summary

    return duplicate_summary(read_households(spark, data_dir))


def split_by_role(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each record's numeric cells as doubles and its categorical cells as text, in table order.

    Both sides are also written as tables of their own, under the columns' names.
    """
    hh = read_households(spark, data_dir)
    roles = profiling.infer_column_roles(hh, exclude=("hh_id", "src_file", "loc")).orderBy("position").collect()
    types = {f.name: f.dataType for f in hh.schema.fields}
    sides = {"numeric": {}, "categorical": {}}
    for name, role in ((r["column_name"], r["role"]) for r in roles):
        text = f"CAST({sql_name(name)} AS STRING)"
        sides[role][name] = profiling.number_sql(name, types[name]) if role == "numeric" else text
    target = out_dir or run_dir(spark, "split_by_role")
    for role, cells in sides.items():
        named = [f"{sql} AS {sql_name(name)}" for name, sql in cells.items()]
        hh.selectExpr("hh_id", "src_file", *named).write.parquet(f"{target}/{role}")
    return hh.selectExpr(
        "hh_id",
        "src_file",
        f"CAST(array({', '.join(sides['numeric'].values())}) AS array<double>) AS numbers",
        f"CAST(array({', '.join(sides['categorical'].values())}) AS array<string>) AS categories",
    )
