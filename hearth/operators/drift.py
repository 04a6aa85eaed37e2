"""How far the values of each export file are from those of the whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField
from pyspark.sql.window import Window

from hearth.functions.columns import sql_name, sql_str
from hearth.operators.profiling import column_slots, missing_sql, number_sql
from hearth.operators.ranges import in_blocks


def _cells(df: DataFrame, fields: list[StructField], numeric: set[str], file_col: str) -> DataFrame:
    """``(file, pos, x, t, n, missing)``: rows per file, column and value, a number ``x`` or a text ``t``."""

    def number(f: StructField) -> str:
        return f"nanvl({number_sql(f.name, f.dataType)}, NULL)" if f.name in numeric else "CAST(NULL AS DOUBLE)"

    def text(f: StructField) -> str:
        missing = missing_sql(f.name, f.dataType)
        return "CAST(NULL AS STRING)" if f.name in numeric else f"IF({missing}, NULL, CAST({sql_name(f.name)} AS STRING))"

    slots = {"file": lambda f: sql_name(file_col), "x": number, "t": text, "m": lambda f: missing_sql(f.name, f.dataType)}
    return column_slots(df, fields, slots).groupBy("file", "pos", "x", "t").agg(
        F.count("*").alias("n"), F.count_if("m").alias("missing")
    )


def _numeric_distance(cells: DataFrame) -> DataFrame:
    """Largest gap between the two cumulative shares.

    Between two values of a file its share stands still while the table's rises,
    so the largest gap lies at one of the file's values or just before it.
    """
    cells = cells.where("x IS NOT NULL").select("file", "pos", "block", "x", "n")
    of_file = cells.groupBy("file", "pos", "block").agg(F.sum("n").alias("n"))
    of_all = of_file.groupBy("pos", "block").agg(F.sum("n").alias("n"))

    def earlier(blocks: DataFrame, prefix: str, *keys: str) -> DataFrame:
        whole = Window.partitionBy(*keys)
        upto = F.sum("n").over(whole.orderBy("block"))
        return blocks.select(*keys, "block", (upto - F.col("n")).alias(f"{prefix}_before"), F.sum("n").over(whole).alias(f"{prefix}_total"))

    block = Window.partitionBy("pos", "block")
    inside = cells.select(
        "*",
        F.sum("n").over(block.orderBy("x")).alias("all_upto"),
        F.sum("n").over(Window.partitionBy("pos", "block", "x")).alias("all_here"),
        F.sum("n").over(Window.partitionBy("pos", "block", "file").orderBy("x")).alias("file_upto"),
    )
    placed = inside.join(earlier(of_all, "all", "pos"), ["pos", "block"]).join(
        earlier(of_file, "file", "file", "pos"), ["file", "pos", "block"]
    )
    at = F.expr("abs((file_before + file_upto) / file_total - (all_before + all_upto) / all_total)")
    before = F.expr("abs((file_before + file_upto - n) / file_total - (all_before + all_upto - all_here) / all_total)")
    return placed.groupBy("file", "pos").agg(F.max(F.greatest(at, before)).alias("distance"))


def _text_distance(cells: DataFrame) -> DataFrame:
    """Half the sum of differences in share; values that a file lacks differ by their whole share."""
    cells = cells.where("t IS NOT NULL").select("file", "pos", "block", "t", "n")
    totals = cells.groupBy("file", "pos").agg(F.sum("n").alias("file_total"))
    whole = totals.groupBy("pos").agg(F.sum("file_total").alias("all_total"))
    here = F.sum("n").over(Window.partitionBy("pos", "block", "t"))
    placed = cells.withColumn("all_here", here).join(totals, ["file", "pos"]).join(whole, "pos")
    return placed.groupBy("file", "pos").agg(
        F.expr(
            "least(1D, (sum(abs(n / file_total - all_here / all_total)) + (max(all_total) - sum(all_here)) / max(all_total)) / 2)"
        ).alias("distance")
    )


def part_drift(df: DataFrame, numeric: set[str], file_col: str = "src_file", skip: tuple[str, ...] = ("hh_id",)) -> DataFrame:
    """Null shares and distance to the whole table, for each file and column.

    Columns in ``numeric`` are compared by their cumulative shares
    (Kolmogorov-Smirnov), all others by the shares of their values (total
    variation). A file without a value in a column has no distance there.
    """
    fields = [f for f in df.schema.fields if f.name not in (file_col, *skip)]
    cells = in_blocks(_cells(df, fields, numeric, file_col), "pos", "x", "t")
    files = cells.groupBy("file", "pos").agg(F.sum("n").alias("n_rows"), F.sum("missing").alias("missing"))
    whole = files.groupBy("pos").agg((F.sum("missing") / F.sum("n_rows")).alias("null_share_all"))
    distances = _numeric_distance(cells).union(_text_distance(cells))
    names = ", ".join(sql_str(f.name) for f in fields)
    return files.join(whole, "pos").join(distances, ["file", "pos"], "left").select(
        F.col("file").alias(file_col),
        F.expr(f"element_at(array({names}), pos + 1)").alias("column_name"),
        "n_rows",
        (F.col("missing") / F.col("n_rows")).alias("null_share"),
        "null_share_all",
        "distance",
    )
