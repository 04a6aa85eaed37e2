"""Household segmentation features: type by mean, impute, reduce, rescale.

The segmentation jobs work on one export part. Columns are typed in one pass
(a column is numeric when the mean of its numeric readings is neither 0 nor
null), nulls are replaced by those same means, and the numeric columns form
one feature vector per record.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace

import numpy as np
from pyspark.ml import Transformer
from pyspark.ml.feature import PCA, ElementwiseProduct, SQLTransformer, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Vectors
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.functions.columns import in_parts, part_number, part_prefix
from hearth.operators.profiling import infer_column_roles, number_sql
from hearth.sources.tables import DEFAULT_SEGMENT_PART, read_households

# Components kept by the household reduction.
HOUSEHOLD_COMPONENTS = 200
# A component whose deviation is below this share of the largest holds only rounding errors.
CONSTANT_SHARE = 1e-9
IGNORED_COLUMNS = ("hh_id", "src_file", "loc")


@dataclass
class PartFeatures:
    part: int
    columns: list[str]
    values: list[str]  # SQL of each numeric column, nulls imputed
    frame: DataFrame  # hh_id, src_file, x (array<double>), features (vector)
    vector: str = "features"  # the column to reduce


def choose_part(households: DataFrame, part: int, or_lowest: bool) -> int:
    """The requested part; if it holds no rows, the lowest one that does, where that is allowed."""
    numbers = households.select(part_number(F.col("src_file")).alias("p"))
    found = numbers.agg(F.max(F.col("p") == part).alias("present"), F.min("p").alias("lowest")).first()
    if found["present"]:
        return part
    if not or_lowest or found["lowest"] is None:
        raise ValueError(f"export part {part} holds no rows")
    return int(found["lowest"])


def prepare_part_features(spark: SparkSession, data_dir: str, part: int = DEFAULT_SEGMENT_PART, or_lowest: bool = False,
                          categorical: Iterable[str] = ()) -> PartFeatures:
    """One part's numeric columns as features; ``categorical`` names columns that are codes, whatever their mean."""
    hh = read_households(spark, data_dir)
    chosen = choose_part(hh, part, or_lowest)
    rows = hh.filter(in_parts(F.col("src_file"), [chosen]))
    roles = infer_column_roles(rows, exclude=(*IGNORED_COLUMNS, *categorical)).collect()
    numeric = sorted((r for r in roles if r["role"] == "numeric"), key=lambda r: r["position"])
    types = {f.name: f.dataType for f in rows.schema.fields}
    cols = [r["column_name"] for r in numeric]
    means = {r["column_name"]: float(r["mean"]) for r in numeric}
    filled = [f"coalesce({number_sql(c, types[c])}, {means[c]!r}D)" for c in cols]
    frame = rows.selectExpr("hh_id", "src_file", "array(" + ", ".join(filled) + ") AS x").withColumn(
        "features", array_to_vector("x")
    )
    return PartFeatures(chosen, cols, filled, frame)


def standardise(prepared: PartFeatures) -> tuple[Transformer, PartFeatures]:
    """Divide each numeric column by its sample deviation, so that large amounts don't outweigh scores.

    A column whose deviation is mere rounding of its mean becomes 0.
    """
    stats = prepared.frame.select(Summarizer.metrics("std", "mean").summary(F.col("features")).alias("s")).first()["s"]
    sizes = zip(stats["std"].toArray(), np.abs(stats["mean"].toArray()))
    scale = Vectors.dense([1.0 / std if std > CONSTANT_SHARE * mean else 0.0 for std, mean in sizes])
    model = ElementwiseProduct(scalingVec=scale, inputCol="features", outputCol="standard")
    return model, replace(prepared, frame=model.transform(prepared.frame), vector="standard")


def reduce(prepared: PartFeatures, k: int = HOUSEHOLD_COMPONENTS):
    """Fit PCA on the covariance of the features; project without centring."""
    k = min(k, len(prepared.columns))
    model = PCA(k=k, inputCol=prepared.vector, outputCol="pca").fit(prepared.frame)
    return model, model.transform(prepared.frame)


def rescale(projected: DataFrame):
    """Divide each component by its sample deviation; one that is constant up to rounding becomes 0."""
    std = projected.select(Summarizer.std(F.col("pca"))).first()[0].toArray()
    scale = [1.0 / s if s > CONSTANT_SHARE * std.max() else 0.0 for s in std]
    model = ElementwiseProduct(scalingVec=Vectors.dense(scale), inputCol="pca", outputCol="scaled")
    return model, model.transform(projected)


def raw_record_stages(prepared: PartFeatures) -> list:
    """Stages that turn any household record into the fit's feature vector, with the fit's means.

    They also mark the records of the fitted part in ``in_fitted_part``.
    """
    names = [f"numeric_{i}" for i in range(len(prepared.columns))]
    values = ", ".join(f"{sql} AS {name}" for sql, name in zip(prepared.values, names))
    fitted = f"coalesce(startswith(src_file, '{part_prefix(prepared.part)}'), false) AS in_fitted_part"
    return [
        SQLTransformer(statement=f"SELECT *, {fitted}, {values} FROM __THIS__"),
        VectorAssembler(inputCols=names, outputCol="features", handleInvalid="keep"),
    ]
