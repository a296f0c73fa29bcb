"""Filters that select the training and scoring cohorts from the modelling table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmill.errors import DataCheckError
from cardmill.months import Months, MonthSpec
from cardmill.sources.tables import read_table

ROW_KEY = ("customer_id", "date_of_data")
LABEL = "is_increase"
TRAINING_MONTHS = "202401-202410"
SCORING_MONTHS = "202401-202407"


def is_eligible() -> Column:
    """Return a predicate for offer eligibility: the customer holds a YC card and has given both marketing consents."""
    return F.expr("card_type = 'YC' AND consent_a = 1 AND consent_b = 1")


def has_label() -> Column:
    return F.col(LABEL).isin(0, 1)


def in_months(months: MonthSpec) -> Column:
    """Return a predicate for `date_of_data` being in `months`. Ranges compare as strings to allow predicate pushdown."""
    months = Months.of(months)
    month_col = F.col("date_of_data")
    return (
        month_col.between(months.labels[0], months.labels[-1])
        if months.is_range
        else month_col.isin(months.labels)
    )


def filter_cohort(
    df: DataFrame, months: MonthSpec | None = None, labelled: bool = False
) -> DataFrame:
    """Keep the eligible rows in `months` (all months by default). If `labelled`, also require a 0/1 label."""
    df = df.filter(
        is_eligible() if months is None else is_eligible() & in_months(months)
    )
    return df.filter(has_label()) if labelled else df


def read_training_cohort(
    spark: SparkSession, data_dir: str, months: MonthSpec
) -> DataFrame:
    """Read the eligible, labelled `model_inputs` rows for the given months."""
    return filter_cohort(
        read_table(spark, data_dir, "model_inputs"), months, labelled=True
    )


def count_classes(cohort_df: DataFrame) -> tuple[int, int]:
    """Return the negative and positive row counts. Training needs both, so a missing class raises `DataCheckError`."""
    class_counts = dict(cohort_df.groupBy(LABEL).count().collect())
    if not {0, 1} <= set(class_counts):
        raise DataCheckError(
            f"Training needs rows of both labels, but the rows by label are {class_counts}"
        )
    return class_counts[0], class_counts[1]
