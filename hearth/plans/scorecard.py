"""Everything derived for a household record, side by side."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.functions.columns import qcol
from hearth.operators import clustering as km
from hearth.operators import moments, pca, themes
from hearth.plans.cleaning import CLASS_LABEL, PREDICTORS
from hearth.plans.clustering import INCOME, saved_lifestyle_centres, saved_segments
from hearth.plans.decomposition import PROJECTION_COMPONENTS
from hearth.plans.models import latest_forest, latest_spend_model, score_records
from hearth.sources.tables import read_dictionary_table, read_households
from hearth.workspace import run_dir


def household_scorecard(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lifestyle coordinates and cluster, segment, predicted class and predicted spend of every record.

    Each record passes through all saved models in one scan. So nothing has to be
    joined, and records that share a household id keep their own values. Models that
    aren't saved yet are fitted first. A record without all lifestyle scores has no
    coordinates and no lifestyle cluster.
    """
    households = read_households(spark, data_dir)
    names = themes.theme_columns(read_dictionary_table(spark, data_dir), households, themes.LIFESTYLE, "score")
    scores = themes.repaired_scores(names, themes.LIFESTYLE_UNKNOWN_FILL)
    covariance, means, _ = moments.covariance_matrix(themes.complete_rows(households, names), scores)
    coordinates = pca.projector(means, pca.eigen(covariance)[1], min(PROJECTION_COMPONENTS, len(names)))
    cluster = km.labeller(saved_lifestyle_centres(spark, data_dir))

    complete = reduce(lambda a, b: a & b, [qcol(n).isNotNull() for n in names])
    kept = ["hh_id", "src_file", INCOME, CLASS_LABEL]
    rows = saved_segments(spark, data_dir).transform(households).select(
        *kept, *PREDICTORS, F.when(complete, F.array(*scores)).alias("x"), F.col("cluster").alias("segment")
    )
    kept += ["x", "segment"]
    rows = score_records(latest_forest(spark, data_dir), rows).select(*kept, *PREDICTORS, "predicted_class")
    rows = score_records(latest_spend_model(spark, data_dir), rows).select(*kept, "predicted_class", F.col("prediction").alias("predicted_spend"))
    target = out_dir or run_dir(spark, "household_scorecard")
    rows.select(
        "hh_id", "src_file", INCOME, CLASS_LABEL, coordinates("x").alias("pc"), cluster("x").alias("lifestyle_cluster"),
        "segment", "predicted_class", "predicted_spend",
    ).write.parquet(f"{target}/scorecard")
    return spark.read.parquet(f"{target}/scorecard")
