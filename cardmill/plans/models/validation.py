"""Out-of-time model validation and feature importance."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmill.concurrency import run_concurrently
from cardmill.ml.cohort import (
    LABEL,
    ROW_KEY,
    TRAINING_MONTHS,
    count_classes,
    read_training_cohort,
)
from cardmill.ml.explain import permutation_aucs
from cardmill.ml.training import BOOSTED_TREES, Hyperparameters, predict_score
from cardmill.months import Months, MonthSpec
from cardmill.operators.joins import union_by_name
from cardmill.plans.models.propensity import SCORE
from cardmill.sources.tables import create_local_df

VALIDATION_TREES: Hyperparameters = {"n_trees": 20, "max_depth": 4}


def out_of_time_backtest(
    spark: SparkSession,
    data_dir: str,
    months: MonthSpec = TRAINING_MONTHS,
    test_months: MonthSpec = "202407-202410",
    trees: Hyperparameters = VALIDATION_TREES,
) -> DataFrame:
    """Score each test month with a model trained only on the cohort's earlier months.

    A month is skipped unless its training data contains both classes.
    """
    cohort_df = read_training_cohort(spark, data_dir, months)
    class_counts = cohort_df.groupBy("date_of_data", LABEL).count().collect()

    def count_classes_before(month: str) -> list[int]:
        return [
            sum(
                n
                for period, label, n in class_counts
                if period < month and label == class_label
            )
            for class_label in (0, 1)
        ]

    def score_month(month: str) -> DataFrame:
        model = BOOSTED_TREES.fit(
            cohort_df.filter(F.col("date_of_data") < month), trees
        )
        scored_df = predict_score(
            model,
            cohort_df.filter(F.col("date_of_data") == month),
            [*ROW_KEY, LABEL],
            SCORE,
        )
        return scored_df.withColumn(
            "n_train_rows", F.lit(sum(count_classes_before(month)))
        )

    testable_months = [
        month
        for month in Months.of(test_months).labels
        if all(count_classes_before(month))
    ]
    schema = f"customer_id bigint, date_of_data string, {LABEL} int, n_train_rows bigint, {SCORE} double"
    return union_by_name(
        [
            create_local_df(spark, [], schema),
            *run_concurrently(
                spark, [partial(score_month, m) for m in testable_months]
            ),
        ]
    )


def feature_importance(
    spark: SparkSession,
    data_dir: str,
    months: MonthSpec = "202401-202408",
    held_out_months: MonthSpec = "202409-202410",
    trees: Hyperparameters = VALIDATION_TREES,
) -> DataFrame:
    """Rank features by permutation importance: the drop in held-out AUC when a feature's values are shuffled."""
    held_out_df = read_training_cohort(spark, data_dir, held_out_months)
    n_rows = sum(count_classes(held_out_df))
    model = BOOSTED_TREES.fit(read_training_cohort(spark, data_dir, months), trees)
    base_auc, shuffled_aucs = permutation_aucs(model, held_out_df, n_rows)
    auc_drops = {name: base_auc - auc for name, auc in shuffled_aucs.items()}
    ranked_features = sorted(auc_drops, key=lambda name: (-auc_drops[name], name))
    rows = [
        (name, n_rows, base_auc, shuffled_aucs[name], auc_drops[name], rank)
        for rank, name in enumerate(ranked_features, 1)
    ]
    schema = "feature string, n_rows bigint, base_auc double, shuffled_auc double, auc_drop double, feature_rank int"
    return create_local_df(spark, rows, schema)
