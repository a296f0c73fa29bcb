"""Intermediate steps of model scoring and evaluation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmill.ml.cohort import (
    LABEL,
    ROW_KEY,
    TRAINING_MONTHS,
    filter_cohort,
    read_training_cohort,
)
from cardmill.ml.curves import (
    filter_finite_scores,
    labelled_scores,
    compute_roc_points,
    compute_ks_auc,
)
from cardmill.ml.metrics import (
    apply_cutoff,
    classification_metrics,
    confusion_matrix,
    evaluate,
    reported,
)
from cardmill.ml.training import (
    BOOSTED_TREES,
    LOGISTIC,
    Hyperparameters,
    get_feature_names,
    predict_score,
)
from cardmill.plans.models.propensity import PROPENSITY_TREES, saved_model
from cardmill.plans.scores.evaluation import MODEL_KEY
from cardmill.sources.tables import read_table, create_local_df
from cardmill.sources.versions import load_model, save_model
from cardmill.workspace import resolve_target_path


def split_importances(
    spark: SparkSession, data_dir: str, tree_params: Hyperparameters = PROPENSITY_TREES
) -> DataFrame:
    """Fit boosted trees once on the training cohort and return the gain-based feature importances."""
    model = BOOSTED_TREES.fit(
        read_training_cohort(spark, data_dir, TRAINING_MONTHS), tree_params
    )
    importances = zip(
        get_feature_names(model),
        model.stages[-1].featureImportances.toArray(),
        strict=True,
    )
    return create_local_df(spark, importances, "feature string, importance double")


def linear_scores(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Fit and save the logistic regression model, then reload it and score all eligible rows."""
    inputs_df = read_table(spark, data_dir, "model_inputs")
    model_dir = resolve_target_path(spark, model_dir, "logistic")
    save_model(
        spark,
        LOGISTIC.fit(filter_cohort(inputs_df, TRAINING_MONTHS, labelled=True)),
        model_dir,
    )
    return predict_score(
        load_model(spark, model_dir), filter_cohort(inputs_df), ROW_KEY
    )


def propensity_beside_label(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return the saved model's score and the label for each eligible row, without writing the scores."""
    eligible_df = filter_cohort(read_table(spark, data_dir, "model_inputs"))
    return predict_score(
        saved_model(spark, data_dir, model_dir), eligible_df, [*ROW_KEY, LABEL]
    )


def propensity_quality_by_month(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Evaluate the saved model on each month's eligible, labelled rows."""
    eligible_df = filter_cohort(
        read_table(spark, data_dir, "model_inputs"), labelled=True
    )
    return evaluate(
        eligible_df,
        model=saved_model(spark, data_dir, model_dir),
        groups=["date_of_data"],
    )


MODEL_AUCS_SQL = """
SELECT model_name, sum((fpr - last_fpr) * (tpr + last_tpr) / 2) AS auc
FROM (SELECT *, lag(fpr, 1, 0) OVER falling AS last_fpr, lag(tpr, 1, 0) OVER falling AS last_tpr
      FROM ${roc_curve} WINDOW falling AS (PARTITION BY model_name ORDER BY threshold DESC))
GROUP BY ALL
"""


def model_aucs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of each model in `score_history`."""
    scores_df = labelled_scores(read_table(spark, data_dir, "score_history"))
    return compute_ks_auc(compute_roc_points(scores_df, MODEL_KEY), MODEL_KEY).select(
        *MODEL_KEY, "auc"
    )


PREDICTIONS_SQL = "SELECT *, (score >= 0.5)::INT AS predicted FROM score_history WHERE isfinite(score)"


def predictions(spark: SparkSession, data_dir: str, cutoff: float = 0.5) -> DataFrame:
    """Return each finite score in `score_history` with its binary prediction at the cutoff."""
    scores_df = filter_finite_scores(read_table(spark, data_dir, "score_history"))
    return scores_df.withColumn("predicted", apply_cutoff("score", cutoff))


PREDICTION_COUNTS_SQL = "SELECT model_name, tn, fp, fn, tp FROM ${evaluate_fixed_cutoffs} WHERE cutoff_pct = 50"


def prediction_counts(
    spark: SparkSession, data_dir: str, cutoff: float = 0.5
) -> DataFrame:
    """Compute each model's confusion matrix at the cutoff."""
    predictions_by_model = labelled_scores(
        predictions(spark, data_dir, cutoff)
    ).groupBy(*MODEL_KEY)
    return predictions_by_model.agg(
        *confusion_matrix(F.col("predicted"), LABEL, 1 - F.col(LABEL))
    )


PREDICTION_QUALITY_SQL = """
SELECT * EXCLUDE (cutoff_pct, tn, fp, fn, tp) FROM ${evaluate_fixed_cutoffs} WHERE cutoff_pct = 50
"""


def prediction_quality(
    spark: SparkSession, data_dir: str, cutoff: float = 0.5
) -> DataFrame:
    """Compute each model's F1, precision, recall, accuracy and Matthews correlation at the cutoff."""
    return prediction_counts(spark, data_dir, cutoff).select(
        *MODEL_KEY, *reported(**classification_metrics())
    )
