"""K-means clustering with multiple random initialisations."""

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmill.concurrency import run_concurrently
from cardmill.ml.training import SEED, repartition_for_fit
from cardmill.workspace import materialize


def assign_clusters(
    df: DataFrame,
    key_cols: Sequence[str],
    feature_cols: Sequence[str],
    n_clusters: int,
    n_starts: int = 4,
) -> DataFrame:
    """Add `cluster_id` using Euclidean distance over `feature_cols`. Rows must be unique on `key_cols`.

    A single run can converge to a poor local optimum, so several run concurrently and the lowest-cost model is kept.
    """
    df = materialize(df)
    any_feature_varies = F.array_max(
        F.array(*(F.min(column) < F.max(column) for column in feature_cols))
    )
    n_rows, has_distinct_points = df.agg(F.count("*"), any_feature_varies).first()
    # Spark's k-means fails with fewer than two distinct points.
    if not has_distinct_points:
        return df.withColumn("cluster_id", F.lit(0))
    features_df = repartition_for_fit(df, key_cols, n_rows).withColumn(
        "features", array_to_vector(F.array(*feature_cols))
    )

    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=n_clusters,
            predictionCol="cluster_id",
            initSteps=4,
            maxIter=100,
            seed=seed,
        ).fit(features_df)

    models = run_concurrently(
        df.sparkSession, [partial(fit, SEED + offset) for offset in range(n_starts)]
    )
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(features_df)
        .drop("features")
    )
