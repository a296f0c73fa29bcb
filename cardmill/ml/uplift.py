"""Heterogeneous treatment effect estimation from observational data.

This is the R-learner of Nie and Wager (Biometrika 108, 2021).
It residualises both outcome and treatment on the features, then models the effect from the two residuals.
It can only adjust for confounders that are captured by the features.
"""

from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.regression import (
    LinearRegression,
    LinearRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmill.concurrency import run_concurrently
from cardmill.errors import DataCheckError
from cardmill.ml.cohort import ROW_KEY
from cardmill.ml.training import SEED, repartition_for_fit, predict_score
from cardmill.operators.joins import union_by_name

# With this many treated rows, estimated differences in effect between customers are shrunk by about half.
_SHRINKAGE_PRIOR_ROWS = 200


def fit_treatment_effect(rows: DataFrame) -> LinearRegressionModel:
    """Fit a model that predicts `effect`, given customer-months with scaled `features`, 0/1 `treated` and `outcome`.

    Uses two-fold cross-fitting by customer: each fold is scored by models trained on the other. The fewer
    treated rows there are, the more the estimates shrink towards the average effect.
    """
    folds_df = rows.withColumn("half", F.pmod(F.xxhash64("customer_id"), 2))
    counts = {
        (half, treated): n
        for half, treated, n in folds_df.groupBy("half", "treated").count().collect()
    }
    if len(counts) < 4:
        raise DataCheckError(
            "Estimating an effect needs treated and untreated rows of several customers"
        )
    partitioned_df = repartition_for_fit(folds_df, ROW_KEY, sum(counts.values()))
    residuals_df = union_by_name(
        run_concurrently(
            rows.sparkSession,
            [partial(_compute_residuals, partitioned_df, half) for half in (0, 1)],
        )
    )
    pseudo_outcomes_df = residuals_df.filter("surprise != 0").selectExpr(
        "features",
        "unexplained / surprise AS implied_effect",
        "surprise * surprise AS weight",
    )
    penalty = _SHRINKAGE_PRIOR_ROWS / (counts[0, 1] + counts[1, 1])
    # Weighted standardisation would let a feature that barely varies among treatable rows give extreme estimates elsewhere.
    return LinearRegression(
        labelCol="implied_effect",
        weightCol="weight",
        predictionCol="effect",
        regParam=penalty,
        standardization=False,
    ).fit(pseudo_outcomes_df)


def _compute_residuals(rows: DataFrame, half: int) -> DataFrame:
    holdout_df = rows.filter(F.col("half") == half)
    train_df = rows.filter(F.col("half") != half)
    outcome_estimator = RandomForestRegressor(
        labelCol="outcome", maxDepth=6, minInstancesPerNode=20, seed=SEED
    )
    treatment_estimator = LogisticRegression(labelCol="treated", regParam=0.001)
    outcome_residuals_df = (
        outcome_estimator.fit(train_df)
        .transform(holdout_df)
        .withColumn("unexplained", F.expr("outcome - prediction"))
    )
    scored_df = predict_score(
        treatment_estimator.fit(train_df),
        outcome_residuals_df.drop("prediction"),
        ["features", "treated", "unexplained"],
    )
    return scored_df.withColumn("surprise", F.expr("treated - score"))
