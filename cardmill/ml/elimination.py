"""Recursive feature elimination."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml import Estimator
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class FeatureEliminationResult(NamedTuple):
    """The dropped features in elimination order, and the importances of the remaining features."""

    dropped: list[str]
    importance: dict[str, float]


def eliminate_features(
    df: DataFrame, feature_names: Sequence[str], estimator: Estimator, n_to_keep: int
) -> FeatureEliminationResult:
    """Repeatedly refit the tree-based `estimator` and drop the least important feature until `n_to_keep` remain.

    `feature_names` names the entries of the vector column `features`. When importances tie, constant
    features are dropped first.
    """
    if not 0 < n_to_keep <= len(feature_names):
        raise ValueError(
            f"Between 1 and {len(feature_names)} inputs can be kept, not {n_to_keep}"
        )
    min_values, max_values = df.agg(
        Summarizer.min(F.col("features")), Summarizer.max(F.col("features"))
    ).first()
    has_variance = {
        name: min_values[i] != max_values[i] for i, name in enumerate(feature_names)
    }
    candidates_df = df.withColumnRenamed("features", "candidates")

    def compute_importances(remaining: Sequence[str]) -> dict[str, float]:
        indices = [feature_names.index(name) for name in remaining]
        sliced_df = VectorSlicer(
            inputCol="candidates", outputCol="features", indices=indices
        ).transform(candidates_df)
        return dict(
            zip(
                remaining,
                estimator.fit(sliced_df).featureImportances.toArray().tolist(),
                strict=True,
            )
        )

    dropped, importances = [], compute_importances(feature_names)
    while len(importances) > n_to_keep:
        least_important = min(
            importances, key=lambda name: (importances[name], has_variance[name], name)
        )
        dropped.append(least_important)
        importances = compute_importances(
            [name for name in importances if name != least_important]
        )
    return FeatureEliminationResult(dropped, importances)
