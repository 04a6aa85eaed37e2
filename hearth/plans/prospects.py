"""Which households are likely to buy a camera."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.functions.columns import sql_name
from hearth.operators import themes
from hearth.operators.models import model_name, save_model
from hearth.operators.quality import assign_split
from hearth.plans.models import SPLIT_SEED
from hearth.sources.tables import read_dictionary_table, read_households
from hearth.workspace import run_dir

CAMERA_NAME = "camera_purchase"
BOUGHT_CAMERA = "F1009"
PHOTOGRAPHY_FLAGS = ("F4873", "F8867")


def _predictor_sql(scores: list[str], flags: tuple[str, ...]) -> list[str]:
    """Scores with unknown, null included, at the middle of their scale, and flags as numbers."""
    unknown = themes.LIFESTYLE_UNKNOWN_FILL
    return [
        *(f"CAST(coalesce(nullif({sql_name(c)}, 0), {unknown}D) AS DOUBLE)" for c in scores),
        *(f"CASE {sql_name(c)} WHEN 'Y' THEN 1D WHEN 'U' THEN 0D ELSE 0.5D END" for c in flags),
    ]


def camera_purchase_likelihood(spark: SparkSession, data_dir: str, seed: int = SPLIT_SEED, strength: float = 0.02,
                               out_dir: str | None = None) -> DataFrame:
    """Each record's likelihood of a camera purchase, learned from recorded purchases.

    A logistic regression on all lifestyle scores and the photography flags learns
    from the training side's records with a known purchase. All records of a household
    lie on one side. Every record is scored, whatever it lacks; the model is saved.
    """
    households = read_households(spark, data_dir)
    scores = themes.theme_columns(read_dictionary_table(spark, data_dir), households, themes.LIFESTYLE, "score")
    values = _predictor_sql(scores, PHOTOGRAPHY_FLAGS)
    names = [f"predictor_{i}" for i in range(len(values))]
    record = SQLTransformer(statement="SELECT *, " + ", ".join(f"{v} AS {n}" for v, n in zip(values, names)) + " FROM __THIS__")
    vector = VectorAssembler(inputCols=names, outputCol="predictors")
    rows = assign_split(households.select("hh_id", "src_file", BOUGHT_CAMERA, *scores, *PHOTOGRAPHY_FLAGS), seed)
    known = vector.transform(record.transform(rows.where(f"side = 'train' AND {BOUGHT_CAMERA} IS NOT NULL")))
    known = known.select(F.col(BOUGHT_CAMERA).cast("double").alias("label"), "predictors").persist()
    scaler = StandardScaler(inputCol="predictors", outputCol="features", withMean=True).fit(known)
    fit = LogisticRegression(regParam=strength, standardization=False).fit(scaler.transform(known))
    known.unpersist()
    model = PipelineModel([record, vector, scaler, fit])
    save_model(spark, model, model_name(CAMERA_NAME, data_dir))
    target = out_dir or run_dir(spark, "camera_purchase_likelihood")
    likelihood = vector_to_array("probability")[1]
    model.transform(rows).select("hh_id", "src_file", BOUGHT_CAMERA, "side", likelihood.alias("likelihood")).write.parquet(f"{target}/likelihood")
    return spark.read.parquet(f"{target}/likelihood")
