"""Intermediate steps that build the model's feature vector from `model_inputs`.

Estimators are fitted on the training cohort and applied to every row of the table.
"""

from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline, Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmill.functions.dates import days_to_month_end, text_date
from cardmill.ml.cohort import (
    LABEL,
    ROW_KEY,
    TRAINING_MONTHS,
    filter_cohort,
    read_training_cohort,
)
from cardmill.ml.preprocessing import (
    MissingValueImputer,
    OutlierCapper,
    normalize_category,
)
from cardmill.ml.training import (
    BOOSTED_TREES,
    CATEGORY_COLUMN,
    FILL_RULES,
    MODEL_INPUTS,
    build_category_steps,
    build_numeric_steps,
)
from cardmill.months import MonthSpec
from cardmill.operators.columns import cast_schema, melt, name_at_index, select_by_name
from cardmill.operators.profiling import profile_columns
from cardmill.sources.scans import scan_period
from cardmill.sources.schemas import NUMERIC_INPUTS, SCHEMAS
from cardmill.sources.sinks import write_profile_csv
from cardmill.sources.tables import read_table
from cardmill.workspace import resolve_target_path

SALARY_UPDATE_AGES_SQL = """
SELECT customer_id, date_of_data,
       CASE WHEN regexp_full_match(last_salary_update, '[0-9]{8}')
            THEN (last_day(month_start) - try_strptime(last_salary_update, '%Y%m%d')::DATE)::INT END AS days
FROM ${dated_attributes}
"""


def salary_update_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the days from the last salary update to month end per customer and month."""
    attributes_df = scan_period(
        read_table(spark, data_dir, "customer_attributes"), "date_of_data"
    )
    return attributes_df.select(
        *ROW_KEY, days_to_month_end(text_date("last_salary_update")).alias("days")
    )


INPUTS_WITHOUT_NAN_SQL = """
SELECT customer_id, date_of_data, card_type, consent_a, consent_b, is_increase, education,
       list_filter([COLUMNS('^(sum|max|min|avg|count|limit|days|total)_.*')], lambda x: NOT isnan(x))[1] AS '\\0'
FROM model_inputs
"""


def inputs_without_nan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast `model_inputs` to its declared schema, replacing NaN with null."""
    return cast_schema(
        read_table(spark, data_dir, "model_inputs"), SCHEMAS["model_inputs"]
    )


RECENCY_INPUTS_SQL = (
    "SELECT customer_id, date_of_data, COLUMNS('days_from') FROM model_inputs"
)


def recency_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the recency features (days since an event), which are the ones imputed with their maximum."""
    inputs_df = read_table(spark, data_dir, "model_inputs")
    return inputs_df.select(
        *ROW_KEY, *select_by_name(inputs_df.columns, contains="days_from")
    )


TRAINING_ROWS_SQL = "SELECT * FROM ${training_cohort}"


def training_rows(
    spark: SparkSession, data_dir: str, months: MonthSpec = TRAINING_MONTHS
) -> DataFrame:
    """Return the eligible, labelled rows for the training months."""
    return read_training_cohort(spark, data_dir, months)


TRAINING_LABELS_SQL = (
    "SELECT customer_id, date_of_data, is_increase AS label FROM ${training_cohort}"
)


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key and label of each training row."""
    return training_rows(spark, data_dir).select(*ROW_KEY, F.col(LABEL).alias("label"))


INPUT_PROFILES_SQL = """
SELECT date_of_data, feature AS column_name, count(x) AS n_values, avg(x) AS mean_value,
       stddev_samp(x) AS std_value, min(x) AS min_value, quantile_cont(x, 0.25) AS p25,
       quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max_value
FROM ${input_values} GROUP BY ALL
"""


def input_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly summary statistics for each numeric feature."""
    return profile_columns(
        read_table(spark, data_dir, "model_inputs"), columns=NUMERIC_INPUTS
    )


SAVED_INPUT_PROFILES_SQL = INPUT_PROFILES_SQL


def saved_input_profiles(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the input profiles to one CSV file per month, and read them back."""
    profiles_df = input_profiles(spark, data_dir)
    target = resolve_target_path(spark, target, "input_profiles")
    write_profile_csv(profiles_df, target, ["date_of_data"])
    stored_df = spark.read.csv(target, profiles_df.schema, header=True)
    return stored_df.fillna({"date_of_data": ""}).select(*profiles_df.columns)


EDUCATION_LEVELS_SQL = """
SELECT customer_id, date_of_data, coalesce(nullif(education, 99), 9999)::VARCHAR AS education FROM model_inputs
"""


def education_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize education codes, mapping all unknown values to a single category."""
    education_df = read_table(spark, data_dir, "model_inputs").select(
        *ROW_KEY, CATEGORY_COLUMN
    )
    return normalize_category(CATEGORY_COLUMN).transform(education_df)


def education_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode education, with one column per category seen in training."""
    encoded_df = _fit_and_transform(build_category_steps(), spark, data_dir)
    return encoded_df.select(
        *ROW_KEY, *select_by_name(encoded_df.columns, contains=CATEGORY_COLUMN)
    )


MAX_FILLED_VALUES_SQL = """
SELECT customer_id, date_of_data, feature, filled AS value FROM ${filled_values}
WHERE contains(feature, 'days_from')
"""


def max_filled_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recency features with missing values imputed with the training maximum."""
    rules = {column: rule for column, rule in FILL_RULES.items() if rule == "max"}
    return _to_long_format(
        _fit_and_transform([MissingValueImputer(rules)], spark, data_dir), list(rules)
    )


ZERO_FILLED_VALUES_SQL = """
SELECT customer_id, date_of_data, feature, filled AS value FROM ${filled_values}
WHERE NOT contains(feature, 'days_from')
"""


def zero_filled_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-recency numeric features with missing values imputed with 0."""
    rules = {column: rule for column, rule in FILL_RULES.items() if rule != "max"}
    return _to_long_format(
        _fit_and_transform([MissingValueImputer(rules)], spark, data_dir), list(rules)
    )


CAPPED_VALUES_SQL = """
SELECT customer_id, date_of_data, feature, least(greatest(filled, lower_bound), upper_bound) AS value
FROM ${filled_values} JOIN ${fit_preprocessing} USING (feature)
"""


def capped_values(
    spark: SparkSession, data_dir: str, percentile: float = 0.25
) -> DataFrame:
    """Return the numeric features after imputation and outlier capping."""
    stages = [
        MissingValueImputer(FILL_RULES),
        OutlierCapper(NUMERIC_INPUTS, percentile),
    ]
    return _to_long_format(_fit_and_transform(stages, spark, data_dir), NUMERIC_INPUTS)


SCALED_VALUES_SQL = f"""
SELECT customer_id, date_of_data, feature, (value - center) / scale AS value
FROM ({CAPPED_VALUES_SQL}) JOIN ${{fit_preprocessing}} USING (feature)
"""


def scaled_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numeric features after imputation, outlier capping and standardization."""
    return _to_long_format(
        _fit_and_transform(build_numeric_steps(), spark, data_dir), NUMERIC_INPUTS
    )


def prepared_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the tree model's full preprocessing pipeline to the eligible rows of all months."""
    return _load_preprocessed_inputs(spark, data_dir).select(*ROW_KEY, *MODEL_INPUTS)


def input_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the feature vectors of eligible rows into one row per vector index (`place`)."""
    vector_elements = F.posexplode(vector_to_array("features")).alias("place", "value")
    return (
        _load_preprocessed_inputs(spark, data_dir)
        .select(*ROW_KEY, vector_elements)
        .withColumn("feature", name_at_index(MODEL_INPUTS))
    )


def _fit_and_transform(
    stages: Sequence[Estimator | Transformer], spark: SparkSession, data_dir: str
) -> DataFrame:
    pipeline_model = Pipeline(stages=list(stages)).fit(training_rows(spark, data_dir))
    return pipeline_model.transform(read_table(spark, data_dir, "model_inputs"))


def _to_long_format(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return melt(df, ROW_KEY, columns).select(
        *ROW_KEY, name_at_index(columns).alias("feature"), "value"
    )


def _load_preprocessed_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    preprocessor = BOOSTED_TREES.fit_preparation(training_rows(spark, data_dir))
    return preprocessor.transform(
        filter_cohort(read_table(spark, data_dir, "model_inputs"))
    )
