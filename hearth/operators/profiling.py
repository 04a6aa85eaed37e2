"""Whole-table profiling of wide household tables.

A household table has hundreds of columns. Asking one question per column
(one Spark job each) costs hundreds of scans; every function here instead
unpivots each row into one row per column (``stack``) and feeds a small
aggregate grouped by column position, so the table is read once. The plan
grows linearly with the width while the aggregate stays a handful of
functions; the partial aggregate on every task holds one buffer per column
(or per distinct value, for class counts) before anything is shuffled.
Nothing but schema-sized results reaches the driver.

The expressions are generated as SQL text: one parse per expression instead
of thousands of small calls from Python, which matters at 350+ columns.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField

from hearth.functions.columns import (
    DECIMAL_PATTERN,
    is_fractional,
    is_integral,
    is_numeric,
    is_string,
    sql_name,
    sql_str,
)


def _fields(df: DataFrame, columns: Iterable[str] | None = None) -> list[StructField]:
    if columns is None:
        return list(df.schema.fields)
    by_name = {f.name: f for f in df.schema.fields}
    columns = list(columns)
    missing = [c for c in columns if c not in by_name]
    if missing:
        raise ValueError(f"columns not in table: {missing}")
    return [by_name[c] for c in columns]


def missing_sql(name: str, dt: DataType) -> str:
    """SQL text: the cell is null, or NaN for floating-point columns."""
    c = sql_name(name)
    if is_fractional(dt):
        return f"({c} IS NULL OR isnan({c}))"
    return f"({c} IS NULL)"


def number_sql(name: str, dt: DataType) -> str | None:
    """SQL text of a cell as a double: numbers as stored, decimal text parsed."""
    c = sql_name(name)
    if is_numeric(dt):
        return f"CAST({c} AS DOUBLE)"
    if is_string(dt):
        pattern = sql_str(DECIMAL_PATTERN)
        return f"CASE WHEN trim({c}) RLIKE {pattern} THEN try_cast(trim({c}) AS DOUBLE) END"
    return None



def column_slots(df: DataFrame, fields: list[StructField], slots: dict[str, callable], keys: tuple[str, ...] = ()) -> DataFrame:
    """Unpivot every row into one row per column: (keys, pos, slot1, slot2, ...).

    ``slots`` maps a slot name to a function (field) -> SQL text of that slot's
    value for the field (each slot must have one type across fields). The
    result feeds a small aggregate grouped by ``pos``: its plan grows linearly
    with the column count while the aggregate itself stays a few functions,
    and the partial aggregate keeps one buffer per column on every task.
    """
    args = []
    for i, f in enumerate(fields):
        args.append(", ".join([str(i)] + [fn(f) for fn in slots.values()]))
    cols = ", ".join(["pos"] + list(slots))
    return df.selectExpr(*map(sql_name, keys), f"stack({len(fields)}, {', '.join(args)}) AS ({cols})")


def name_of_pos(fields: list[StructField]) -> str:
    return "element_at(array(" + ", ".join(sql_str(f.name) for f in fields) + "), pos + 1)"


def _typed(kind: str):
    """Slot builders: the cell when the column is of ``kind``, else a typed null."""

    def build(f: StructField) -> str:
        c = sql_name(f.name)
        if kind == "i":
            return f"CAST({c} AS BIGINT)" if is_integral(f.dataType) else "CAST(NULL AS BIGINT)"
        if kind == "d":
            return f"CAST({c} AS DOUBLE)" if is_fractional(f.dataType) else "CAST(NULL AS DOUBLE)"
        if is_integral(f.dataType) or is_fractional(f.dataType):
            return "CAST(NULL AS STRING)"
        return f"CAST({c} AS STRING)"

    return build


def _missing_slot(f: StructField) -> str:
    return missing_sql(f.name, f.dataType)


def type_name(field: StructField) -> str:
    """Lower-case simple type name: 'bigint', 'int', 'double', 'string', ..."""
    return field.dataType.simpleString()


def table_shape(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        "n_rows", F.lit(len(df.columns)).cast("int").alias("n_columns")
    )


def schema_report(spark: SparkSession, df: DataFrame) -> DataFrame:
    rows = [(i + 1, f.name, type_name(f)) for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string")


def null_counts(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Null (or NaN) cells of every column, in one pass."""
    fields = _fields(df, columns)
    return (
        column_slots(df, fields, {"m": _missing_slot})
        .groupBy("pos")
        .agg(F.count_if("m").cast("bigint").alias("null_count"))
        .selectExpr(f"{name_of_pos(fields)} AS column_name", "null_count")
    )


# All digits of a double, without an exponent.
_PLAIN = "0.0" + "#" * 330


def describe_columns(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Count, mean, sample stddev, min and max of every column, in one pass.

    Numeric columns get all five (min and max as plain decimal text); text
    columns get count and lexical (code point) bounds only.
    """
    fields = _fields(df, columns)
    slots = column_slots(df, fields, {"i": _typed("i"), "d": _typed("d"), "t": _typed("t")})
    number = F.coalesce(F.col("i").cast("double"), F.col("d"))
    # Numbers have no text, so each numeric column is one group here; text columns have one per value.
    values = slots.groupBy("pos", "t").agg(
        (F.count("i") + F.count("d") + F.count("t")).alias("n"),
        F.avg(number).alias("mean"), F.stddev_samp(number).alias("stddev"),
        F.min("i").alias("imin"), F.max("i").alias("imax"), F.min("d").alias("dmin"), F.max("d").alias("dmax"),
    )
    agg = values.groupBy("pos").agg(
        F.sum("n").cast("bigint").alias("n"),
        *(F.max(c).alias(c) for c in ("mean", "stddev", "imin", "imax", "dmin", "dmax")),
        F.min("t").alias("tmin"), F.max("t").alias("tmax"),
    )
    return agg.selectExpr(
        f"{name_of_pos(fields)} AS column_name",
        "n",
        "CAST(mean AS DOUBLE) AS mean",
        "CAST(stddev AS DOUBLE) AS stddev",
        f"coalesce(CAST(imin AS STRING), format_number(dmin, '{_PLAIN}'), tmin) AS min",
        f"coalesce(CAST(imax AS STRING), format_number(dmax, '{_PLAIN}'), tmax) AS max",
    )


def distinct_count(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Exact number of classes per column, null counting as one class.

    The table is unpivoted to (column, value) pairs and de-duplicated with a
    grouped aggregate; the partial aggregate on each task collapses repeated
    values before the shuffle, so what moves is the set of distinct values per
    task, not the table.
    """
    fields = _fields(df, columns)
    slots = column_slots(df, fields, {"i": _typed("i"), "d": _typed("d"), "t": _typed("t")})
    return (
        slots.distinct()
        .groupBy("pos")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_distinct"))
        .selectExpr(f"{name_of_pos(fields)} AS column_name", "n_distinct")
    )


def distinct_values(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Frequency of every value (as text, null included) of the given columns."""
    fields = _fields(df, columns)
    args = ", ".join(f"{sql_str(f.name)}, CAST({sql_name(f.name)} AS STRING)" for f in fields)
    return (
        df.selectExpr(f"stack({len(fields)}, {args}) AS (column_name, value)")
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n"))
    )


def coordinate_bounds(df: DataFrame, lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    la, lo = sql_name(lat), sql_name(lon)
    return df.selectExpr(
        f"CAST(min({la}) AS DOUBLE) AS lat_min",
        f"CAST(max({la}) AS DOUBLE) AS lat_max",
        f"CAST(min({lo}) AS DOUBLE) AS lon_min",
        f"CAST(max({lo}) AS DOUBLE) AS lon_max",
    )


def infer_column_roles(df: DataFrame, exclude: Iterable[str] = ("loc",)) -> DataFrame:
    """Numeric or categorical by mean, for every column, in one pass.

    A cell counts as a number if it is stored as one or is text that, trimmed,
    reads as a decimal number. A column whose mean is null or exactly 0 is
    categorical (so an all-zero column is categorical and digit-coded text is
    numeric); the mean is reported so callers can override the rule.
    """
    skip = set(exclude)
    positions = {f.name: i for i, f in enumerate(df.schema.fields, start=1)}
    fields = [f for f in df.schema.fields if f.name not in skip]

    def number(f: StructField) -> str:
        return number_sql(f.name, f.dataType) or "CAST(NULL AS DOUBLE)"

    order = "array(" + ", ".join(str(positions[f.name]) for f in fields) + ")"
    return (
        column_slots(df, fields, {"x": number})
        .groupBy("pos")
        .agg(F.avg("x").cast("double").alias("mean"))
        .selectExpr(
            f"{name_of_pos(fields)} AS column_name",
            f"CAST(element_at({order}, pos + 1) AS INT) AS position",
            "mean",
            "CASE WHEN mean IS NULL OR mean = 0 THEN 'categorical' ELSE 'numeric' END AS role",
        )
    )


def profile_table(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """One profile row per column: type, nulls, sentinels, classes and bounds.

    One pass: the table is unpivoted to typed (column, value) slots and
    collapsed to (column, value, rows) -- the partial aggregate does this on
    every task before the shuffle. Every measure, the exact class count
    included, then comes from that value table.
    """
    fields = _fields(df, columns)
    slots = column_slots(df, fields, {"i": _typed("i"), "d": _typed("d"), "t": _typed("t")})
    values = slots.groupBy("pos", "i", "d", "t").agg(F.count(F.lit(1)).alias("c"))
    missing = F.col("i").isNull() & (F.col("d").isNull() | F.isnan("d")) & F.col("t").isNull()
    per_col = values.groupBy("pos").agg(
        F.sum("c").cast("bigint").alias("n_rows"),
        F.sum(F.when(missing, F.col("c")).otherwise(0)).cast("bigint").alias("null_count"),
        F.sum(F.when((F.col("i") == 0) | (F.col("d") == 0), F.col("c")).otherwise(0)).cast("bigint").alias("zeros"),
        F.sum(F.when(F.col("t") == "Y", F.col("c")).otherwise(0)).cast("bigint").alias("ys"),
        F.sum(F.when(F.col("t") == "U", F.col("c")).otherwise(0)).cast("bigint").alias("us"),
        F.count(F.lit(1)).cast("bigint").alias("n_distinct"),
        F.min("i").alias("imin"), F.max("i").alias("imax"),
        F.min("d").alias("dmin"), F.max("d").alias("dmax"),
        F.min("t").alias("tmin"), F.max("t").alias("tmax"),
    )
    kinds = "array(" + ", ".join(
        "'n'" if is_numeric(f.dataType) else ("'t'" if is_string(f.dataType) else "'o'") for f in fields
    ) + ")"
    types = "array(" + ", ".join(sql_str(type_name(f)) for f in fields) + ")"
    return per_col.selectExpr(
        f"{name_of_pos(fields)} AS column_name",
        f"element_at({types}, pos + 1) AS data_type",
        "n_rows",
        "null_count",
        f"CASE WHEN element_at({kinds}, pos + 1) = 'n' THEN zeros END AS zero_count",
        f"CASE WHEN element_at({kinds}, pos + 1) = 't' THEN ys END AS y_count",
        f"CASE WHEN element_at({kinds}, pos + 1) = 't' THEN us END AS u_count",
        "n_distinct",
        "coalesce(CAST(imin AS STRING), CAST(dmin AS STRING), tmin) AS min",
        "coalesce(CAST(imax AS STRING), CAST(dmax AS STRING), tmax) AS max",
    )


def mean_imputation_fit(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Mean of the non-null, non-NaN values of each column and how many cells it fills.

    One pass. Columns with no value at all are dropped (they cannot be imputed).
    """
    fields = _fields(df, columns)

    def value(f: StructField) -> str:
        return f"CASE WHEN NOT {missing_sql(f.name, f.dataType)} THEN CAST({sql_name(f.name)} AS DOUBLE) END"

    return (
        column_slots(df, fields, {"v": value, "m": _missing_slot})
        .groupBy("pos")
        .agg(F.avg("v").cast("double").alias("fill_value"), F.count_if("m").cast("bigint").alias("n_filled"))
        .selectExpr(f"{name_of_pos(fields)} AS column_name", "fill_value", "n_filled")
        .filter(F.col("fill_value").isNotNull())
    )


def apply_mean_imputation(df: DataFrame, fills: dict[str, float]) -> DataFrame:
    """Replace null and NaN cells in place with each column's fill value (as double)."""
    types = {f.name: f.dataType for f in df.schema.fields}
    out = []
    for name in df.columns:
        c = sql_name(name)
        if name in fills:
            out.append(
                f"CASE WHEN {missing_sql(name, types[name])} THEN {float(fills[name])!r}D "
                f"ELSE CAST({c} AS DOUBLE) END AS {c}"
            )
        else:
            out.append(c)
    return df.selectExpr(*out)


def numeric_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    skip = set(exclude)
    return [
        f.name
        for f in df.schema.fields
        if f.name not in skip and (is_integral(f.dataType) or is_fractional(f.dataType))
    ]
