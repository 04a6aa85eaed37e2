"""The main factors behind all numeric household columns."""

from __future__ import annotations

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.feature import PCA, ElementwiseProduct, SQLTransformer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.functions.columns import is_integral
from hearth.operators import themes
from hearth.operators.models import model_name, save_model
from hearth.operators.profiling import column_slots, infer_column_roles, number_sql
from hearth.sources.tables import read_dictionary_table, read_households
from hearth.workspace import run_dir

FACTORS_NAME = "household_factors"
# Columns whose digits are codes of categories.
DIGIT_CODES = ("F3471", "F7504", "F10952")
UNKNOWN_FILLS = {themes.LIFESTYLE: themes.LIFESTYLE_UNKNOWN_FILL, themes.MEDIA: themes.MEDIA_UNKNOWN_FILL}


def _dictionary(spark: SparkSession, data_dir: str) -> dict[str, tuple[str, str]]:
    """Theme and detail of each listed column; the first line counts."""
    first = read_dictionary_table(spark, data_dir).groupBy("column_name").agg(F.min_by(F.struct(F.lower("vertical"), "detail"), "line_no").alias("d"))
    return {r["column_name"]: tuple(r["d"]) for r in first.collect()}


def _numeric_values(households: DataFrame, themes_of: dict[str, tuple[str, str]], codes: tuple[str, ...]) -> dict[str, str]:
    """SQL of each numeric column that varies, unknown scores repaired and gaps filled with the mean."""
    roles = infer_column_roles(households, exclude=("hh_id", "loc", *codes)).where("role = 'numeric'").collect()
    numeric = {r["column_name"] for r in roles}
    fields = [f for f in households.schema.fields if f.name in numeric]

    def repaired(field) -> str:
        value, fill = number_sql(field.name, field.dataType), UNKNOWN_FILLS.get(themes_of.get(field.name, ("",))[0])
        return f"CASE WHEN {value} = 0 THEN {fill}D ELSE {value} END" if fill and is_integral(field.dataType) else value

    stats = column_slots(households, fields, {"x": repaired}).groupBy("pos").agg(F.avg("x").alias("mean"), (F.min("x") < F.max("x")).alias("varies"))
    return {fields[r["pos"]].name: f"coalesce({repaired(fields[r['pos']])}, {r['mean']!r}D)" for r in stats.orderBy("pos").collect() if r["varies"]}


def household_factors(spark: SparkSession, data_dir: str, codes: tuple[str, ...] = DIGIT_CODES, components: int = 200, top: int = 10,
                      out_dir: str | None = None) -> DataFrame:
    """Each component's strongest columns, with their weights and meaning.

    All columns are brought to the same deviation first, so that dollar amounts
    don't drown the scores. ``codes`` are columns to leave out, as their digits name
    categories. Saves one model from raw record to coordinates, and writes each
    record's coordinates.
    """
    households, listed = read_households(spark, data_dir), _dictionary(spark, data_dir)
    values = _numeric_values(households, listed, codes)
    columns, names = list(values), [f"numeric_{i}" for i in range(len(values))]
    record = SQLTransformer(statement="SELECT *, " + ", ".join(f"{v} AS {n}" for v, n in zip(values.values(), names)) + " FROM __THIS__")
    vector = VectorAssembler(inputCols=names, outputCol="features")
    rows = vector.transform(record.transform(households)).select("features")
    scaler = StandardScaler(inputCol="features", outputCol="standard", withMean=True, withStd=True).fit(rows)
    pca = PCA(k=min(components, len(columns)), inputCol="standard", outputCol="unsigned").fit(scaler.transform(rows))
    weights = pca.pc.toArray()
    largest = weights[np.abs(weights).argmax(axis=0), np.arange(weights.shape[1])]
    signs = ElementwiseProduct(scalingVec=Vectors.dense(np.sign(largest)), inputCol="unsigned", outputCol="factors")
    model = PipelineModel([record, vector, scaler, pca, signs])
    save_model(spark, model, model_name(FACTORS_NAME, data_dir))
    target = out_dir or run_dir(spark, "household_factors")
    model.transform(households).select("hh_id", "src_file", vector_to_array("factors").alias("factors")).write.parquet(f"{target}/coordinates")
    found = []
    for c, share in enumerate(pca.explainedVariance.toArray()):
        weight = weights[:, c] * np.sign(largest[c])
        for rank, i in enumerate(np.argsort(-np.abs(weight), kind="stable")[:top]):
            found.append((c + 1, rank + 1, columns[i], float(weight[i]), float(share), listed.get(columns[i], (None, None))[1]))
    return spark.createDataFrame(found, "component int, rank int, column_name string, loading double, variance_ratio double, detail string")
