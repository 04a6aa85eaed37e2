"""Structured Streaming monitors over export part files arriving in a folder.

Each monitor reads the folder as a file stream (new part files are picked up
as they land), keeps its aggregate in Spark's checkpointed state, and writes
a snapshot of the full result for every micro-batch. A stopped monitor
restarted on the same checkpoint resumes from the files it has not committed,
so no file is counted twice. Scoring is a stateless append into a Parquet
sink, whose commit log makes each record's prediction land exactly once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from hearth.functions.columns import part_number, sql_str
from hearth.operators.models import score
from hearth.operators.profiling import missing_sql


# What one micro-batch reads: enough to keep many tasks busy, however small the files are.
BATCH_BYTES = 2**32
# Columns counted in one scan; Spark neither compiles nor reads in batches what has over 100.
COLUMNS_PER_SCAN = 64


def household_stream(spark: SparkSession, folder: str, schema: StructType, bytes_per_batch: int = BATCH_BYTES) -> DataFrame:
    """The household records of every part file in ``folder``, as a stream; a larger file is a batch of its own."""
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", bytes_per_batch).parquet(folder)


def segment_stats_stream(stream: DataFrame, x: str = "F7504", y: str = "F3464") -> DataFrame:
    mean = F.avg(F.col(y)).cast("double")
    return stream.groupBy(F.col(x).alias("density")).agg(
        F.count(F.col(x)).cast("bigint").alias("n_rows"),
        F.count(F.col(y)).cast("bigint").alias("y_count"),
        mean.alias("mean"),
        F.min(F.col(y)).cast("double").alias("min"),
        F.max(F.col(y)).cast("double").alias("max"),
        (mean * F.count(F.col(x))).cast("double").alias("purch_power"),
    )


def part_counts_stream(stream: DataFrame) -> DataFrame:
    return stream.groupBy("src_file").agg(F.count(F.lit(1)).cast("bigint").alias("n_rows")).select(
        "src_file", part_number(F.col("src_file")).alias("part_no"), "n_rows"
    )


def null_counts_stream(stream: DataFrame) -> DataFrame:
    """Per-column null (or NaN) counts, via one keyed streaming aggregate.

    Columns are counted side by side, one group of them after another: each group is
    a scan of its own columns, narrow enough for Spark to compile and read in batches.
    """
    fields = stream.schema.fields
    groups = [fields[i : i + COLUMNS_PER_SCAN] for i in range(0, len(fields), COLUMNS_PER_SCAN)]
    flags = [f"m{i}" for i in range(len(groups[0]))]

    def missing(number: int, group: list[StructField]) -> DataFrame:
        found = [*(missing_sql(f.name, f.dataType) for f in group), *["false"] * (len(flags) - len(group))]
        return stream.selectExpr(f"{number} AS part", *(f"{sql} AS {flag}" for sql, flag in zip(found, flags)))

    counts = reduce(DataFrame.union, [missing(i, group) for i, group in enumerate(groups)]).groupBy("part").agg(
        *[F.count_if(flag).alias(flag) for flag in flags], F.count("*").alias("n_rows")
    )
    names = ", ".join(sql_str(f.name) for f in fields)
    cells = counts.select("part", "n_rows", F.posexplode(F.array(*flags)).alias("pos", "null_count"))
    return cells.withColumn("place", F.col("part") * len(flags) + F.col("pos")).where(F.col("place") < len(fields)).select(
        F.expr(f"element_at(array({names}), place + 1)").alias("column_name"), "null_count", "n_rows"
    )


def run_snapshots(result: DataFrame, out_dir: str, checkpoint: str, name: str) -> DataFrame:
    """Run an aggregate to the end of the available files, writing one snapshot per batch.

    Returns the latest snapshot. A batch replayed after a failure rewrites its
    own snapshot folder, so replays are idempotent.
    """
    spark = result.sparkSession

    def write_snapshot(batch: DataFrame, epoch: int) -> None:
        # Not coalesce: one task would then update all the state.
        batch.repartition(1).write.mode("overwrite").parquet(f"{out_dir}/snapshots/epoch={epoch:012d}")

    q = (
        result.writeStream.queryName(name)
        .outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_snapshot)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return latest_snapshot(spark, out_dir)


def latest_snapshot(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest snapshot; the others' files are listed but not read."""
    snapshots = spark.read.parquet(f"{out_dir}/snapshots")
    newest = max(path.rsplit("/", 1)[0] for path in snapshots.inputFiles())
    return spark.read.schema(snapshots.drop("epoch").schema).parquet(newest)


def run_scoring(stream: DataFrame, model, out_dir: str, checkpoint: str, name: str) -> DataFrame:
    """Append each arriving record's predicted class to a Parquet table, exactly once."""
    prepared = stream.withColumn("F9268", F.coalesce(F.col("F9268"), F.lit("U")))
    scored = score(model, prepared).select("hh_id", "src_file", F.col("predicted_class").alias("prediction"))
    q = (
        scored.writeStream.queryName(name)
        .outputMode("append")
        .format("parquet")
        .option("path", f"{out_dir}/predictions")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return stream.sparkSession.read.parquet(f"{out_dir}/predictions")
