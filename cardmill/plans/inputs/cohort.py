"""Class balance and cross-validation folds for the training cohort."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardmill.functions.codes import ALL_GROUP
from cardmill.functions.numbers import safe_divide
from cardmill.functions.sql_text import named_columns
from cardmill.ml.cohort import LABEL, ROW_KEY, TRAINING_MONTHS, read_training_cohort
from cardmill.ml.folds import assign_folds
from cardmill.months import MonthSpec


def class_balance(
    spark: SparkSession, data_dir: str, months: MonthSpec = TRAINING_MONTHS
) -> DataFrame:
    """Report the size and label distribution of the training cohort, by month and across 'all' months."""
    cohort_df = read_training_cohort(spark, data_dir, months)
    grouping_sets = [["date_of_data", LABEL], [LABEL]]
    counts_df = (
        cohort_df.groupingSets(grouping_sets, *grouping_sets[0])
        .agg(
            *named_columns(n_rows="count(*)", n_customers="count(DISTINCT customer_id)")
        )
        .fillna({"date_of_data": ALL_GROUP})
    )
    return counts_df.withColumn(
        "share",
        safe_divide("n_rows", F.sum("n_rows").over(Window.partitionBy("date_of_data"))),
    )


def stratified_folds(
    spark: SparkSession,
    data_dir: str,
    months: MonthSpec = TRAINING_MONTHS,
    n_folds: int = 5,
) -> DataFrame:
    """Split the training cohort into reproducible cross-validation folds, stratified by label."""
    return assign_folds(
        read_training_cohort(spark, data_dir, months).select(*ROW_KEY, LABEL), n_folds
    )
