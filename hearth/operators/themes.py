"""Dictionary-driven column groups ("verticals") and their repairs.

The column dictionary assigns each coded household column to a theme
(lifestyle, media, purchase, financial, demographic) in inconsistent case.
Within a theme, integer columns are modeled scores (0 = unknown) and string
columns are self-reported flags ('Y', 'U' or null). The dictionary is
schema-sized (one row per column), so resolving a theme collects it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearth.functions.columns import (
    encode_flag,
    sql_name,
    sql_str,
    is_integral,
    is_string,
    qcol,
    replace_zero,
)

LIFESTYLE = "lifestyle"
MEDIA = "media"

# Midpoints that replace the 'unknown' score 0: likelihood scores run 1-99,
# media usage scores 1-10.
LIFESTYLE_UNKNOWN_FILL = 50.0
MEDIA_UNKNOWN_FILL = 5.0


def theme_columns(dictionary: DataFrame, households: DataFrame, theme: str, kind: str | None = None) -> list[str]:
    """Columns the dictionary assigns to ``theme`` (compared lower-cased), in line order.

    ``kind`` keeps only 'score' (integer) or 'flag' (string) columns. A column
    listed in the dictionary but missing from the table is an error.
    """
    rows = (
        dictionary.filter(F.lower(F.col("vertical")) == theme.lower())
        .select("line_no", "column_name")
        .orderBy("line_no")
        .collect()
    )
    types = {f.name: f.dataType for f in households.schema.fields}
    names = [r["column_name"] for r in rows]
    missing = [n for n in names if n not in types]
    if missing:
        raise ValueError(f"dictionary lists columns the table lacks: {missing[:10]}")
    if kind == "score":
        return [n for n in names if is_integral(types[n])]
    if kind == "flag":
        return [n for n in names if is_string(types[n])]
    return names



def repaired_scores(names: list[str], fill: float) -> list[Column]:
    """Scores as doubles with the unknown 0 replaced by ``fill``; null stays null."""
    return [replace_zero(qcol(n).cast("double"), fill) for n in names]


def encoded_flags(names: list[str]) -> list[Column]:
    return [encode_flag(qcol(n)) for n in names]


def complete_rows(df: DataFrame, names: list[str]) -> DataFrame:
    """Rows with a value in every one of ``names``."""
    cond = F.lit(True)
    for n in names:
        cond = cond & qcol(n).isNotNull()
    return df.filter(cond)


def theme_matrix(df: DataFrame, scores: list[str], flags: list[str], keys=("hh_id", "src_file")) -> DataFrame:
    """Per record: repaired lifestyle scores and encoded flags as two arrays."""
    return df.select(
        *[qcol(k) for k in keys],
        F.array(*repaired_scores(scores, LIFESTYLE_UNKNOWN_FILL)).alias("scores"),
        F.array(*encoded_flags(flags)).alias("flags"),
    )


def scale_by_population_stddev(df: DataFrame, names: list[str], fill: float, keys=("hh_id", "src_file")) -> DataFrame:
    """Each repaired score divided by its column's population standard deviation.

    The deviations (one number per column) come from one aggregate and are
    applied as literals in a second, fully parallel projection.
    """
    values = repaired_scores(names, fill)
    sds = df.agg(*[F.stddev_pop(v).alias(f"sd{i}") for i, v in enumerate(values)]).first()
    scaled = []
    for i, v in enumerate(values):
        sd = sds[f"sd{i}"]
        scaled.append(v / F.lit(float(sd)) if sd is not None and sd > 0 else F.lit(None).cast("double"))
    return df.select(*[qcol(k) for k in keys], F.array(*scaled).alias("scaled"))


def sentinel_counts(df: DataFrame, scores: list[str], flags: list[str]) -> DataFrame:
    """Cells holding 0 (scores) or exactly 'Y' / 'U' (flags), per column and in total.

    One pass: the theme columns are unpivoted to (column, token) hits and
    counted per column; ``share`` divides by the table's row count.
    """
    from hearth.operators.profiling import column_slots

    by_name = {f.name: f for f in df.schema.fields}
    fields = [by_name[n] for n in scores + flags]
    score_set = set(scores)

    def zero(f):
        return f"({sql_name(f.name)} = 0)" if f.name in score_set else "false"

    def token(t):
        return lambda f: "false" if f.name in score_set else f"({sql_name(f.name)} = {sql_str(t)})"

    names = "array(" + ", ".join(sql_str(f.name) for f in fields) + ")"
    per_pos = (
        column_slots(df, fields, {"z": zero, "y": token("Y"), "u": token("U")})
        .groupBy("pos")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_if("z").alias("z"), F.count_if("y").alias("y"),
             F.count_if("u").alias("u"))
    )
    n_scores = len(scores)
    per_col = per_pos.selectExpr(
        "n_rows",
        f"element_at({names}, pos + 1) AS column_name",
        f"CASE WHEN pos < {n_scores} THEN array(named_struct('token', '0', 'n', z)) "
        "ELSE array(named_struct('token', 'Y', 'n', y), named_struct('token', 'U', 'n', u)) END AS hits",
    ).selectExpr("n_rows", "column_name", "inline(hits)")
    totals = per_col.groupBy("token").agg(F.max("n_rows").alias("n_rows"), F.sum("n").alias("n")).select(
        "n_rows", F.lit("*").alias("column_name"), "token", "n"
    )
    both = per_col.select("n_rows", "column_name", "token", "n").unionByName(totals)
    return both.select(
        "column_name", "token", F.col("n").cast("bigint").alias("n"),
        (F.col("n") / F.col("n_rows")).cast("double").alias("share"),
    )


def missing_by_theme(df: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Per lower-cased theme: listed columns, missing cells over all rows, any missing.

    Missing cells of every column come from one aggregate; the per-theme roll-up
    joins that column-sized result to the dictionary.
    """
    from hearth.operators.profiling import null_counts

    types = {f.name for f in df.schema.fields}
    listed = dictionary.select("column_name", F.lower(F.col("vertical")).alias("vertical"))
    present = [r["column_name"] for r in listed.select("column_name").collect() if r["column_name"] in types]
    nulls = null_counts(df, present)
    per_theme = (
        listed.join(nulls, on="column_name", how="left")
        .groupBy("vertical")
        .agg(
            F.count(F.lit(1)).cast("int").alias("n_columns"),
            F.coalesce(F.sum("null_count"), F.lit(0)).cast("bigint").alias("missing_cells"),
        )
    )
    return per_theme.withColumn("any_missing", F.col("missing_cells") > 0)


def _outside_domain(scores: list[str], flags: list[str]) -> dict[str, Column]:
    """Per column, whether its cell is outside the code domain; never null.

    Scores must be 0-99 (a null score is a violation); flags must be exactly
    'Y', 'U' or null.
    """
    bad = {n: qcol(n).isNull() | (qcol(n) < 0) | (qcol(n) > 99) for n in scores}
    return bad | {n: qcol(n).isNotNull() & ~qcol(n).isin("Y", "U") for n in flags}


def has_violation(scores: list[str], flags: list[str]) -> Column:
    """Whether any cell of a row is outside its code domain."""
    return F.array_contains(F.array(*_outside_domain(scores, flags).values()), True)


def lifestyle_violations(scores: list[str], flags: list[str]) -> Column:
    """Array of (column_name, value) cells outside their code domain."""
    cells = [
        F.when(bad, F.struct(F.lit(n).alias("column_name"), qcol(n).cast("string").alias("value")))
        for n, bad in _outside_domain(scores, flags).items()
    ]
    return F.filter(F.array(*cells), lambda x: x.isNotNull())
