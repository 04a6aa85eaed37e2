"""Jobs about deliveries: which record of a household is current, and how each file compares."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql.window import Window

from hearth.functions.columns import sql_name
from hearth.operators.drift import part_drift
from hearth.operators.group_filter import GroupFilter
from hearth.operators.profiling import column_slots, infer_column_roles, name_of_pos
from hearth.sources.tables import read_export_listing, read_households
from hearth.workspace import run_dir

# A household's place says nothing about its people, so moves are no changes.
UNCOMPARED = ("hh_id", "src_file", "latitude", "longitude")


def _written(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each listed file was last written."""
    return read_export_listing(spark, data_dir).groupBy(F.col("name").alias("src_file")).agg(
        F.max("modification_time").alias("modification_time")
    )


def current_households(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The newest record of each household, and how many records it has.

    Newest is the record from the file written last; files that the listing lacks
    are older than all others, and the greatest name decides ties. All records are
    written with all columns, to ``records/version=current`` and
    ``records/version=replaced``. A record is known by its place in its file, so
    exact copies are told apart and only a few columns are grouped by household.
    Whole records are shuffled only for households that have several.
    """
    households = read_households(spark, data_dir)
    place = [F.col("_metadata.file_path").alias("_path"), F.col("_metadata.row_index").alias("_row")]
    newest = (
        households.select("hh_id", "src_file", "loc", "F14592", *place)
        .join(_written(spark, data_dir), "src_file", "left")
        .groupBy("hh_id")
        .agg(
            F.max(F.struct("modification_time", "src_file", "_path", "_row", "loc", "F14592")).alias("r"),
            F.count("*").alias("n_rows"),
        )
    )
    target = out_dir or run_dir(spark, "current_households")
    newest.select("hh_id", "r.*", "n_rows").write.parquet(f"{target}/newest")
    newest = spark.read.parquet(f"{target}/newest")
    several = GroupFilter(newest, "hh_id", F.max("n_rows") > 1)
    records = several.mark(households.select("*", *place), "_several")
    marks = several.mark(newest.select("hh_id", "_path", "_row"), "_several").where("_several").select("_path", "_row", F.lit("current").alias("version"))
    rest = records.where("_several").join(marks, ["_path", "_row"], "left").fillna("replaced", ["version"])
    records = records.where("not _several").withColumn("version", F.lit("current")).unionByName(rest)
    records.drop("_path", "_row", "_several").write.partitionBy("version").parquet(f"{target}/records")
    return newest.select("hh_id", "src_file", "modification_time", "loc", "F14592", "n_rows")


def part_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each export file against the whole table, column by column."""
    households = read_households(spark, data_dir)
    roles = infer_column_roles(households, exclude=("hh_id", "src_file", "loc")).where("role = 'numeric'").collect()
    return part_drift(households, {r["column_name"] for r in roles})


def household_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every value of a household that differs from its previous export file, with both values.

    Files are in the order in which they were last written, unlisted ones first and
    ties by name. A file may hold several records of a household, so what is compared
    is the set of a column's values there, as text and with null last.
    """
    households = read_households(spark, data_dir)
    fields = [f for f in households.schema.fields if f.name not in UNCOMPARED]
    file = F.xxhash64("src_file")  # numbers are compared without sorting all records
    moved = GroupFilter(households, "hh_id", F.min(file) != F.max(file)).mark(households, "_moved").where("_moved")
    cells = column_slots(moved, fields, {"value": lambda f: f"CAST({sql_name(f.name)} AS STRING)"}, keys=("hh_id", "src_file"))
    none = F.array(F.lit(None).cast("string"))
    values = cells.groupBy("hh_id", "src_file", "pos").agg(
        F.concat(F.sort_array(F.collect_set("value")), F.when(F.count("value") < F.count("*"), none).otherwise(F.slice(none, 1, 0))).alias("new_values")
    )
    files = Window.partitionBy("hh_id", "pos").orderBy(F.col("modification_time").asc_nulls_first(), "src_file")
    compared = values.join(_written(spark, data_dir), "src_file", "left").select(
        "hh_id", "src_file", "pos", F.lag("src_file").over(files).alias("previous_file"), F.lag("new_values").over(files).alias("old_values"), "new_values"
    )
    changed = compared.where(F.col("previous_file").isNotNull() & ~F.col("old_values").eqNullSafe(F.col("new_values")))
    return changed.selectExpr("hh_id", "src_file", f"{name_of_pos(fields)} AS column_name", "previous_file", "old_values", "new_values")
