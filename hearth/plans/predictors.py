"""How much each household column tells about the columns that the models predict."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from hearth.functions.columns import parse_decimal, sql_name
from hearth.operators.group_filter import GroupFilter
from hearth.operators.profiling import column_slots, name_of_pos
from hearth.plans.cleaning import CLASS_LABEL, SPEND_LABEL
from hearth.sources.tables import read_households
from hearth.workspace import run_dir

_CELL = ["pos", "value"]


def _exact_value(field: StructField) -> str:
    return f"coalesce(concat('=', CAST({sql_name(field.name)} AS STRING)), '')"  # null is a value of its own


def _class_errors(cells: DataFrame) -> DataFrame:
    """Summed squared error over the 0/1 numbers of all classes, by column."""
    cells = cells.where("class IS NOT NULL")
    counts = cells.groupBy(*_CELL, "class").agg(F.sum("n").cast("double").alias("in_class"))
    totals = counts.groupBy(*_CELL).agg(F.sum("in_class").alias("total"), F.sum(F.col("in_class") * F.col("in_class")).alias("squares"))
    shares = counts.groupBy("pos", "class").agg(F.sum("in_class").alias("n"))
    shares = shares.join(shares.groupBy("pos").agg(F.sum("n").alias("rows"), F.sum(F.col("n") * F.col("n")).alias("all_squares")), "pos")
    known = cells.join(counts, [*_CELL, "class"]).join(shares.select("pos", "class", F.expr("n / rows").alias("share")), ["pos", "class"])
    # A household with one record has one class, so all those of a class err alike.
    units = known.groupBy(*_CELL, "household", F.when(F.col("household").isNull(), F.col("class")).alias("of")).agg(
        F.sum("n").cast("double").alias("n"), F.sum(F.expr("n * in_class")).alias("common"), F.sum(F.expr("n * n")).alias("own"), F.sum(F.expr("n * share")).alias("share")
    )
    one = F.col("household").isNull()
    size = F.when(one, 1).otherwise(F.col("n")).cast("double")
    common, own, share = (F.when(one, F.col(c) / F.col("n")).otherwise(F.col(c)) for c in ("common", "own", "share"))
    own = F.when(one, 1.0).otherwise(own)
    others = F.col("total") - size
    guessed = size - 2 * (common - own) / others + size * (F.col("squares") - 2 * common + own) / (others * others)
    overall = size - 2 * share + size * F.col("all_squares") / (F.col("rows") * F.col("rows"))
    baseline = shares.select("pos", "rows", "all_squares").distinct()
    errors = units.join(totals, _CELL).join(baseline, "pos").select(
        "pos", (F.when(others > 0, guessed).otherwise(overall) * F.when(one, F.col("n")).otherwise(1)).alias("error")
    )
    return _strength(errors, totals, baseline.select("pos", F.expr("rows - all_squares / rows").alias("base")))


def _spend_errors(cells: DataFrame) -> DataFrame:
    """Summed squared error of guessed spend, by column; spend is centred, so that its mean is 0."""
    cells = cells.where("n_spend > 0").groupBy(*_CELL, "household").agg(
        F.sum("n_spend").cast("double").alias("n"), F.sum("spend").alias("s"), F.sum("spend_squares").alias("ss")
    )
    totals = cells.groupBy(*_CELL).agg(F.sum("n").alias("total"), F.sum("s").alias("sum"), F.sum("ss").alias("squares"))
    alone = F.expr("total * total * ss - 2 * total * sum * s + n * sum * sum") / F.expr("(total - 1) * (total - 1)")
    guess = F.expr("(sum - s) / (total - n)")
    grouped = F.col("ss") - 2 * guess * F.col("s") + F.col("n") * guess * guess
    error = (
        F.when(F.col("household").isNull(), F.when(F.col("total") > 1, alone).otherwise(F.col("ss")))
        .otherwise(F.when(F.col("total") > F.col("n"), grouped).otherwise(F.col("ss")))
    )
    base = totals.groupBy("pos").agg(F.sum("squares").alias("base"))
    return _strength(cells.join(totals, _CELL).select("pos", error.alias("error")), totals, base)


def _strength(errors: DataFrame, totals: DataFrame, base: DataFrame) -> DataFrame:
    sizes = totals.groupBy("pos").agg(F.sum("total").cast("bigint").alias("n"), F.count("*").alias("n_values"))
    strength = F.when(F.col("base") > 0, 1 - F.col("error") / F.col("base"))
    return errors.groupBy("pos").agg(F.sum("error").alias("error")).join(base, "pos").join(sizes, "pos").select("pos", "n", "n_values", strength.alias("strength"))


def predictor_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """The share of a target's squared error that each column's values explain, for segment class and spend.

    A record's target is guessed as the mean of other households' records with the
    same value, or of all records if there are none. So a column that names each
    household gets no credit. Null is a value of its own.

    One pass counts records per column, value and class. Only households that may
    have several records are counted one by one.
    """
    households = read_households(spark, data_dir)
    fields = [f for f in households.schema.fields if f.name not in ("hh_id", "src_file")]
    spend = parse_decimal(F.col(SPEND_LABEL))
    mean = households.agg(F.avg(spend)).first()[0] or 0.0
    rows = GroupFilter(households, "hh_id", F.count("*") > 1).mark(households, "_several").select(
        "*", F.when(F.col("_several"), F.col("hh_id")).alias("_household"), (spend - F.lit(mean)).alias("_spend"), F.col(CLASS_LABEL).alias("_class")
    )
    cells = column_slots(rows.where("_spend IS NOT NULL OR _class IS NOT NULL"), fields, {"value": _exact_value}, keys=("_household", "_class", "_spend"))
    path = f"{run_dir(spark, 'predictor_strength')}/cells"
    cells.groupBy(*_CELL, F.col("_household").alias("household"), F.col("_class").alias("class")).agg(
        F.count("*").alias("n"), F.count("_spend").alias("n_spend"), F.sum("_spend").alias("spend"), F.sum(F.expr("_spend * _spend")).alias("spend_squares")
    ).write.parquet(path)
    cells = spark.read.parquet(path)

    def named(strengths: DataFrame, target: str) -> DataFrame:
        found = strengths.selectExpr(f"'{target}' AS target", f"{name_of_pos(fields)} AS column_name", "n", "n_values", "strength")
        return found.where(F.col("column_name") != target)

    return named(_class_errors(cells), CLASS_LABEL).union(named(_spend_errors(cells), SPEND_LABEL))
