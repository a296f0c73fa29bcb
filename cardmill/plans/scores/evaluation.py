"""Evaluation reports for the models in `score_history`.

These reports use rows with a finite score and a known label. Duplicates and reruns are included.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmill.functions.numbers import safe_divide
from cardmill.functions.sql_text import named_columns
from cardmill.ml.bootstrap import bootstrap_auc
from cardmill.ml.curves import (
    approx_ks_auc,
    labelled_scores,
    compute_roc_points,
    count_classes_by_score,
    compute_ks_auc,
)
from cardmill.ml.metrics import (
    apply_cutoff,
    classification_metrics,
    confusion_matrix,
    evaluate,
    reported,
)
from cardmill.sources.tables import read_table

MODEL_KEY = ["model_name"]


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC curve: true and false positive rates at every distinct score."""
    return compute_roc_points(_read_labelled_scores(spark, data_dir), MODEL_KEY).select(
        *MODEL_KEY,
        *named_columns(
            threshold="score",
            tp="positives_through",
            fp="negatives_through",
            tpr=safe_divide("positives_through", "positives_total"),
            fpr=safe_divide("negatives_through", "negatives_total"),
        ),
    )


def ks_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the KS-optimal cutoff, KS statistic and AUC per model and month."""
    group_cols = [*MODEL_KEY, "date_of_data"]
    metrics_df = compute_ks_auc(
        compute_roc_points(_read_labelled_scores(spark, data_dir), group_cols),
        group_cols,
    )
    return metrics_df.select(
        *group_cols, "n_positive", "n_negative", "cutoff", "ks", "auc"
    )


def approx_auc_ks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's AUC and KS statistic to within 0.001, and its cutoff, in a single pass."""
    return approx_ks_auc(_read_labelled_scores(spark, data_dir), MODEL_KEY)


def auc_interval(
    spark: SparkSession, data_dir: str, n_resamples: int = 200, confidence: float = 0.95
) -> DataFrame:
    """Compute a bootstrap confidence interval for each model's AUC by resampling customers."""
    scores_df = _read_labelled_scores(spark, data_dir)
    customer_counts_df = scores_df.groupBy(*MODEL_KEY).agg(
        *named_columns(n_customers="count(DISTINCT customer_id)")
    )
    return customer_counts_df.join(
        bootstrap_auc(scores_df, MODEL_KEY, n_resamples, confidence), MODEL_KEY
    )


def evaluate_scores(
    spark: SparkSession, data_dir: str, cutoff: float | None = None
) -> DataFrame:
    """Evaluate each model at `cutoff` (default: its KS cutoff), with and without sample weights."""
    history_df = read_table(spark, data_dir, "score_history")
    return evaluate(
        history_df,
        score="score",
        groups=MODEL_KEY,
        cutoff=cutoff,
        weight="sample_weight",
    )


def evaluate_fixed_cutoffs(
    spark: SparkSession,
    data_dir: str,
    percents: Sequence[int] = tuple(range(5, 100, 5)),
) -> DataFrame:
    """Compute each model's confusion matrix and classification metrics at each cutoff, given in percent."""
    percents = sorted(set(percents))
    # Bucket scores by the number of cutoffs they meet, so only the aggregated counts are exploded.
    score_bucket = sum(
        (apply_cutoff("score", percent / 100) for percent in percents), F.lit(0)
    )
    counts_df = count_classes_by_score(
        _read_labelled_scores(spark, data_dir).withColumn("score", score_bucket),
        MODEL_KEY,
    )
    confusion_df = (
        counts_df.select(
            "*", F.posexplode(F.lit(percents)).alias("place", "cutoff_pct")
        )
        .groupBy(*MODEL_KEY, "cutoff_pct")
        .agg(*confusion_matrix(apply_cutoff("score", F.col("place") + 1)))
    )
    return confusion_df.select("*", *reported(**classification_metrics()))


def gains_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's lift and cumulative gains by score decile. Tied scores share a decile."""
    roc_df = compute_roc_points(
        _read_labelled_scores(spark, data_dir), MODEL_KEY
    ).selectExpr(
        "*",
        "positives + negatives AS n",
        "positives_total + negatives_total AS n_total",
    )
    decile = "int(1 + 10 * (positives_through + negatives_through - n) div n_total)"
    positive_rate = safe_divide(F.sum("positives"), F.sum("n"))
    return roc_df.groupBy(*MODEL_KEY, *named_columns(decile=decile)).agg(
        *named_columns(
            n_rows="sum(n)",
            n_positive="sum(positives)",
            min_score="min(score)",
            mean_score="sum(score * n) / sum(n)",
            positive_rate=positive_rate,
            lift=safe_divide(
                positive_rate, safe_divide(F.max("positives_total"), F.max("n_total"))
            ),
            captured_share=safe_divide(
                F.max("positives_through"), F.max("positives_total")
            ),
        )
    )


def _read_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled_scores(read_table(spark, data_dir, "score_history"))
