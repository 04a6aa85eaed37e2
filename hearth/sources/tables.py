"""Readers for the household export, its column dictionary and folder listing.

The household table is a flat, wide Parquet dataset (one row per household
record, hundreds of coded ``F<number>`` columns). Readers keep Parquet's own
schema and leave projection and filtering to Catalyst, so a job that touches
three columns only reads three columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField
from pyspark.sql.window import Window

from hearth.functions.columns import in_parts, part_number, qcol, sql_name, sql_str
from hearth.operators.profiling import column_slots

HOUSEHOLDS = "consumer_hh"
DICTIONARY = "verticals"
EXPORT_LISTING = "export_files"

# Decimal numbers in CSV cells, with an exponent where they were written so.
CSV_NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

# The part files the segment reports and supervised jobs load by default.
DEFAULT_REPORT_PARTS = (10, 100, 130, 190, 350, 380)
# The single part the segmentation jobs load by default.
DEFAULT_SEGMENT_PART = 490


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_households(spark: SparkSession, data_dir: str) -> DataFrame:
    """The household table with its stored schema."""
    return read_table(spark, data_dir, HOUSEHOLDS)


def read_dictionary_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The column dictionary as stored (line_no, column_name, vertical, detail)."""
    return read_table(spark, data_dir, DICTIONARY)


def read_export_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export folder listing (path, name, size, modification_time)."""
    return read_table(spark, data_dir, EXPORT_LISTING)


def normalise_dictionary(dictionary: DataFrame) -> DataFrame:
    """Theme and detail lower-cased (full Unicode lower case, no trimming)."""
    return dictionary.select(
        F.col("line_no").cast("int").alias("line_no"),
        F.col("column_name"),
        F.lower(F.col("vertical")).alias("vertical"),
        F.lower(F.col("detail")).alias("detail"),
    )


def read_dictionary_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a headerless dictionary CSV (code, theme, detail) keeping line order.

    A record's place is its file and its order within the file's tasks, so line
    numbers also hold when the file is split. Quoted cells must not hold line breaks.
    """
    raw = spark.read.option("header", False).option("escape", '"').schema("column_name string, vertical string, detail string").csv(path)
    place = [F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("row")]
    lines = Window.orderBy("file", "block", "row")  # a dictionary has one line for each column
    return normalise_dictionary(raw.select("*", *place).withColumn("line_no", F.row_number().over(lines)))



def select_parts(households: DataFrame, parts) -> DataFrame:
    """Rows of the chosen export parts, repeated rows kept, part_no in front.

    The part filter is a set of ``startswith`` predicates on ``src_file`` that
    Parquet evaluates during the scan; with a file-per-part layout the same
    predicate prunes whole files.
    """
    chosen = households.filter(in_parts(F.col("src_file"), parts))
    rest = [c for c in households.columns]
    return chosen.select(part_number(F.col("src_file")).alias("part_no"), *[F.col(f"`{c}`") for c in rest])


def part_manifest(listing: DataFrame, households: DataFrame) -> DataFrame:
    """Part files of the export folder with their row counts (0 for empty files).

    Row counts are one grouped count over ``src_file`` (map-side partial
    aggregation, one output row per file), joined to the listing.
    """
    parts = listing.filter(F.col("name").startswith("part-")).select(
        part_number(F.col("name")).alias("part_no"),
        "name",
        "size",
        "modification_time",
    )
    counts = households.groupBy(F.col("src_file").alias("name")).agg(F.count(F.lit(1)).alias("n_rows"))
    return parts.join(counts, on="name", how="left").select(
        "part_no",
        "name",
        "size",
        "modification_time",
        F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
    )


def running_row_count(spark: SparkSession, households: DataFrame, parts) -> DataFrame:
    """Row total after each listed part is added to the load, in list order.

    One pruned scan counts the chosen parts; the (small) ordered list of steps
    is joined to those counts and a running sum follows the step order.
    """
    steps = spark.createDataFrame(
        [(i + 1, int(p)) for i, p in enumerate(parts)], "step int, part_no int"
    )
    counts = (
        households.filter(in_parts(F.col("src_file"), parts))
        .groupBy(part_number(F.col("src_file")).alias("part_no"))
        .agg(F.count(F.lit(1)).alias("part_rows"))
    )
    w = Window.orderBy("step").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = steps.join(F.broadcast(counts), on="part_no", how="left").select(
        "step", "part_no", F.coalesce(F.col("part_rows"), F.lit(0)).cast("bigint").alias("part_rows")
    )
    return joined.withColumn("total_rows", F.sum("part_rows").over(w).cast("bigint")).select(
        "step", "part_no", "part_rows", "total_rows"
    )


def write_csv_extract(df: DataFrame, path: str) -> str:
    """Write a table as CSV with a header row; nulls as empty cells, text as stored."""
    writer = df.write.mode("errorifexists").option("header", True).option("escape", '"')
    writer.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)
    return path


def csv_column_types(rows: DataFrame) -> dict[str, str]:
    """The narrowest type that fits all filled cells of each text column, from one pass over the table.

    ``int`` and ``bigint`` for whole numbers of 32 and 64 bits, ``double`` for
    other decimal numbers, else ``string``, also for a column without any cell.
    """
    kinds = ("string", "int", "bigint", "double", "string")

    def kind(field: StructField) -> str:
        cell = sql_name(field.name)
        whole = f"CASE WHEN try_cast({cell} AS INT) IS NOT NULL THEN 1 WHEN try_cast({cell} AS BIGINT) IS NOT NULL THEN 2 ELSE 3 END"
        return f"CASE WHEN {cell} RLIKE '^[+-]?[0-9]+$' THEN {whole} WHEN {cell} RLIKE {sql_str(CSV_NUMBER_PATTERN)} THEN 3 WHEN {cell} <> '' THEN 4 ELSE 0 END"

    found = column_slots(rows, rows.schema.fields, {"kind": kind}).groupBy("pos").agg(F.max("kind").alias("kind")).collect()
    widest = {r["pos"]: r["kind"] for r in found}
    return {name: kinds[widest.get(i, 0)] for i, name in enumerate(rows.columns)}


def read_csv_inferred(spark: SparkSession, path: str, line_breaks: bool = False) -> DataFrame:
    """Read a CSV extract with a header row; column types come from all cells.

    Empty cells and empty quoted text both read as null. A large file is read by
    many tasks, unless ``line_breaks`` says that quoted cells may hold some.
    """
    rows = spark.read.option("header", True).option("escape", '"').option("multiLine", line_breaks).option("nullValue", "").csv(path)
    return rows.select(*[F.nullif(qcol(name), F.lit("")).cast(kind).alias(name) for name, kind in csv_column_types(rows).items()])
