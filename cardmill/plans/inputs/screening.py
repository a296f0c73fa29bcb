"""Screen the columns of the feature tables for candidate model inputs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardmill.concurrency import run_concurrently
from cardmill.functions.sql_text import named_columns
from cardmill.ml.cohort import LABEL, TRAINING_MONTHS, filter_cohort
from cardmill.months import Months, MonthSpec
from cardmill.operators.columns import conform_output, to_finite_array
from cardmill.operators.filters import drop_missing
from cardmill.operators.joins import union_by_name
from cardmill.operators.skew import repartition_by_row_count
from cardmill.operators.trailing import HISTORY_MONTHS, WINDOWS
from cardmill.plans.features.account import ACCOUNT
from cardmill.plans.features.digital import DIGITAL
from cardmill.plans.features.modeling import deduplicate_monthly_status
from cardmill.plans.features.payment import PAYMENT, payment_features
from cardmill.plans.features.publishing import FEATURE_KEY
from cardmill.plans.features.spending import SPENDING
from cardmill.sources.scans import scan_period
from cardmill.sources.tables import read_table, read_tables, create_local_df
from cardmill.workspace import materialize

# The (window, statistic) pairs evaluated for every column.
ROLLUPS = (
    ("m1", "value"),
    *(
        (window, statistic)
        for window in ("m1_m3", "m4_m6", "m1_m6")
        for statistic in ("sum", "avg", "min", "max")
    ),
)
# Exclude the key, and a measure that leaks data from after the month end.
_EXCLUDED_COLUMNS = ("customer_id", "no_day_pass_due")
# When sizing partitions, a wide feature row counts as one extra narrow row per this many values.
_VALUES_PER_ROW = 40


def screen_candidate_features(
    spark: SparkSession, data_dir: str, months: MonthSpec = TRAINING_MONTHS
) -> DataFrame:
    """Aggregate each numeric feature over trailing windows and rank the candidates by absolute label correlation.

    The cohort is the eligible, labelled rows of `customer_attributes`. `n_values` counts the rows where a candidate
    is non-null. Missing values are treated as 0 in the per-class means and the Pearson `correlation` with the label.
    """
    months = Months.of(months)
    attributes_df = scan_period(
        read_table(spark, data_dir, "customer_attributes"), "date_of_data", months
    )
    cohort_df = materialize(
        filter_cohort(attributes_df, labelled=True).select(*FEATURE_KEY, LABEL)
    )
    class_counts = dict(cohort_df.groupBy(LABEL).count().collect())

    history_months = months.widened(before=HISTORY_MONTHS)
    (n_customers,) = attributes_df.agg(F.approx_count_distinct("customer_id")).first()
    feature_names, moment_dfs = [], []
    for features_df in _build_feature_tables(spark, data_dir, history_months):
        numeric_columns = [
            name
            for name, dtype in conform_output(features_df).dtypes
            if dtype in ("int", "bigint", "double")
        ]
        columns = [name for name in numeric_columns if name not in _EXCLUDED_COLUMNS]
        moments_df = _compute_moments(
            _collect_trailing_values(
                cohort_df, features_df, columns, n_customers * len(history_months)
            )
        )
        moment_dfs.append(
            moments_df.withColumn("place", F.col("place") + len(feature_names))
        )
        feature_names += columns

    rows = [
        (i, j, name, *rollup)
        for i, name in enumerate(feature_names)
        for j, rollup in enumerate(ROLLUPS)
    ]
    schema = (
        "place int, kind int, column_name string, window_name string, statistic string"
    )
    candidates_df = create_local_df(spark, rows, schema).join(
        union_by_name(moment_dfs), ["place", "kind"], "left"
    )
    return _rank_candidates(
        candidates_df, class_counts.get(1, 0), class_counts.get(0, 0)
    )


def _build_feature_tables(
    spark: SparkSession, data_dir: str, months: Months
) -> list[DataFrame]:
    status_df, payments_df = read_tables(spark, data_dir, *PAYMENT.sources)
    builders = [
        lambda: SPENDING.compute(spark, data_dir, months),
        lambda: payment_features(
            deduplicate_monthly_status(status_df), payments_df, months
        ),
        lambda: ACCOUNT.compute(spark, data_dir, months),
        lambda: DIGITAL.compute(spark, data_dir, months),
    ]
    return run_concurrently(spark, builders)


def _collect_trailing_values(
    cohort_df: DataFrame, features_df: DataFrame, columns: Sequence[str], n_rows: int
) -> DataFrame:
    """Return the label and the monthly values `m1`, `m2`, ... for each cohort row and column index (`place`).

    The roughly `n_rows` feature rows are shuffled once and grouped by customer, so group size is bounded by the
    number of months. Rows are exploded only after the shuffle, and the result is never sorted or materialized.
    """
    monthly_df = features_df.select(
        *FEATURE_KEY, to_finite_array(columns).alias("cells")
    )
    combined_df = drop_missing(union_by_name([monthly_df, cohort_df]), "customer_id")
    partitioned_df = repartition_by_row_count(
        combined_df, ["customer_id"], n_rows * (1 + len(columns) // _VALUES_PER_ROW)
    )
    customers_df = partitioned_df.groupBy("customer_id").agg(
        *named_columns(
            by_month="map_from_entries(collect_list(IF(cells IS NULL, NULL, struct(month, cells))))",
            members=f"collect_list(IF(cells IS NULL, struct(month, {LABEL}), NULL))",
        )
    )
    null_array = F.array_repeat(F.lit(None).cast("double"), len(columns))
    lagged_arrays = [
        F.coalesce(
            F.try_element_at("by_month", F.col("month") - lag), null_array
        ).alias(f"m{lag + 1}")
        for lag in range(HISTORY_MONTHS + 1)
    ]
    cohort_rows_df = customers_df.select("by_month", F.inline("members"))
    series_df = cohort_rows_df.select(
        LABEL, F.posexplode(F.arrays_zip(*lagged_arrays)).alias("place", "series")
    )
    return series_df.select(LABEL, "place", "series.*")


def _build_rollup_sql(window: str, statistic: str) -> str:
    """Build SQL for a statistic over a window's non-null monthly values. It yields null if there are none."""
    first, last = WINDOWS[window]
    columns = [f"m{position}" for position in range(first, last + 1)]
    columns_sql = ", ".join(columns)
    sum_sql = " + ".join(f"coalesce({column}, 0D)" for column in columns)
    count_sql = " + ".join(f"double({column} IS NOT NULL)" for column in columns)
    return {
        "value": columns_sql,
        "sum": f"IF(coalesce({columns_sql}) IS NULL, NULL, {sum_sql})",
        "avg": f"try_divide({sum_sql}, {count_sql})",
        "min": f"least({columns_sql})",
        "max": f"greatest({columns_sql})",
    }[statistic]


def _compute_moments(trailing_df: DataFrame) -> DataFrame:
    """Compute moments of each candidate's non-null values, keyed by column index `place` and rollup index `kind`."""
    non_empty_df = trailing_df.filter(
        F.coalesce(*trailing_df.drop(LABEL, "place").columns).isNotNull()
    )
    rollup_values = F.array(*(F.expr(_build_rollup_sql(*rollup)) for rollup in ROLLUPS))
    candidates_df = non_empty_df.select(
        "place", LABEL, F.posexplode(rollup_values).alias("kind", "value")
    ).dropna()
    return candidates_df.groupBy("place", "kind").agg(
        *named_columns(
            n_values="count(*)",
            positive_total=f"sum(value * {LABEL})",
            negative_total=f"sum(value * (1 - {LABEL}))",
            mean="avg(value)",
            variance="IF(min(value) = max(value), 0, var_pop(value))",
        )
    )


def _rank_candidates(
    candidates_df: DataFrame, n_positive: int, n_negative: int
) -> DataFrame:
    """Rank candidates by absolute correlation, adjusting the moments to count nulls as 0 without a second pass."""
    n_rows = max(n_positive + n_negative, 1)
    stats_df = candidates_df.fillna(0).selectExpr(
        "column_name",
        "window_name",
        "statistic",
        "n_values",
        f"try_divide(positive_total, {n_positive}L) AS mean_positive",
        f"try_divide(negative_total, {n_negative}L) AS mean_negative",
        f"n_values * (variance + mean * mean * (1 - n_values / {n_rows}L)) AS squares",
    )
    scale_factor = F.sqrt(
        F.try_divide(F.lit(n_positive * n_negative / n_rows), "squares")
    )
    correlation = F.round(
        (F.col("mean_positive") - F.col("mean_negative")) * scale_factor, 6
    )
    # An unpartitioned window is safe here: there is one row per candidate, a few thousand in total.
    rank_window = Window.orderBy(
        F.desc_nulls_last(F.abs("correlation")),
        "column_name",
        "window_name",
        "statistic",
    )
    correlations_df = stats_df.withColumn("correlation", correlation).drop("squares")
    return correlations_df.withColumn(
        "candidate_rank", F.row_number().over(rank_window)
    )
