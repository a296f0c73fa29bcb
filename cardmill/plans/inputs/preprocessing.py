"""Fit preprocessing pipelines on the training cohort, save them, and apply them to other rows."""

from collections.abc import Mapping, Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmill.functions.sql_text import finite, literal, quote_identifier
from cardmill.ml.cohort import (
    ROW_KEY,
    SCORING_MONTHS,
    TRAINING_MONTHS,
    filter_cohort,
    read_training_cohort,
)
from cardmill.ml.preprocessing import (
    MissingValueImputer,
    ColumnParams,
    OutlierCapper,
    get_fitted_params,
)
from cardmill.ml.training import (
    CATEGORY_COLUMN,
    FILL_RULES,
    MODEL_INPUTS,
    build_category_steps,
    build_numeric_steps,
)
from cardmill.months import MonthSpec
from cardmill.sources.schemas import NUMERIC_INPUTS
from cardmill.sources.tables import read_table, create_local_df
from cardmill.sources.versions import load_model, save_model
from cardmill.workspace import resolve_target_path

_BOUNDS_SCHEMA = dict.fromkeys(["q1", "q3", "lower_bound", "upper_bound"], "double")


def fit_preprocessing(
    spark: SparkSession,
    data_dir: str,
    months: MonthSpec = TRAINING_MONTHS,
    model_dir: str | None = None,
) -> DataFrame:
    """Fit, save and return the fill value, outlier bounds and scaling parameters of each numeric feature."""
    _, fitted_params = _fit_and_save(
        build_numeric_steps(), read_training_cohort(spark, data_dir, months), model_dir
    )
    param_types = {
        "n_missing": "bigint",
        "fill_value": "double",
        **_BOUNDS_SCHEMA,
        "center": "double",
        "scale": "double",
    }
    return _fitted_params_to_df(spark, fitted_params, param_types)


def approx_outlier_bounds(
    spark: SparkSession,
    data_dir: str,
    months: MonthSpec = TRAINING_MONTHS,
    accuracy: int = 5000,
) -> DataFrame:
    """Compute outlier bounds for the imputed numeric features from approximate quartiles, avoiding a sort."""
    stages = [
        MissingValueImputer(FILL_RULES),
        OutlierCapper(NUMERIC_INPUTS, accuracy=accuracy),
    ]
    model = Pipeline(stages=stages).fit(read_training_cohort(spark, data_dir, months))
    return _fitted_params_to_df(
        spark, get_fitted_params(model), {"n_values": "bigint", **_BOUNDS_SCHEMA}
    ).fillna({"n_values": 0})


def apply_preprocessing(
    spark: SparkSession,
    data_dir: str,
    months: MonthSpec = SCORING_MONTHS,
    training_months: MonthSpec = TRAINING_MONTHS,
    model_dir: str | None = None,
) -> DataFrame:
    """Fit on the training cohort, then transform the eligible rows of `months` into the 26 model inputs."""
    inputs_df = read_table(spark, data_dir, "model_inputs")
    cohort_df = filter_cohort(inputs_df, training_months, labelled=True)
    model_dir, fitted_params = _fit_and_save(
        build_numeric_steps() + build_category_steps(), cohort_df, model_dir
    )
    transformed_df = load_model(spark, model_dir).transform(
        filter_cohort(inputs_df, months)
    )
    return transformed_df.selectExpr(
        *ROW_KEY,
        *(name if name in fitted_params else f"0 AS {name}" for name in MODEL_INPUTS),
    )


def impute_mean(
    spark: SparkSession,
    data_dir: str,
    training_months: MonthSpec = TRAINING_MONTHS,
    model_dir: str | None = None,
) -> DataFrame:
    """Impute missing numeric features with their saved training means, and count the missing values per row."""
    inputs_df = read_table(spark, data_dir, "model_inputs")
    cohort_df = filter_cohort(inputs_df, training_months, labelled=True)
    model_dir, _ = _fit_and_save(
        [MissingValueImputer(dict.fromkeys(NUMERIC_INPUTS, "mean"))],
        cohort_df,
        model_dir,
    )
    n_missing = F.expr(
        " + ".join(f"int({finite(column)} IS NULL)" for column in NUMERIC_INPUTS)
    )
    imputed_df = load_model(spark, model_dir).transform(
        inputs_df.withColumn("n_missing", n_missing)
    )
    return imputed_df.select(*ROW_KEY, *NUMERIC_INPUTS, "n_missing")


def encode_education(
    spark: SparkSession,
    data_dir: str,
    training_months: MonthSpec = TRAINING_MONTHS,
    model_dir: str | None = None,
) -> DataFrame:
    """Return each row's education level and its one-hot encoding over the saved training levels, in long format."""
    inputs_df = read_table(spark, data_dir, "model_inputs")
    cohort_df = filter_cohort(inputs_df, training_months, labelled=True)
    model_dir, indicators = _fit_and_save(build_category_steps(), cohort_df, model_dir)
    structs_sql = ", ".join(
        f"struct({literal(name)}, {quote_identifier(name)} AS flag)"
        for name in indicators
    )
    long_df = (
        load_model(spark, model_dir)
        .transform(inputs_df)
        .selectExpr(
            *ROW_KEY,
            f"{CATEGORY_COLUMN} AS education_level",
            f"inline(CAST(array({structs_sql}) AS ARRAY<STRUCT<indicator_name: STRING, indicator_value: INT>>))",
        )
    )
    return long_df.select(
        *ROW_KEY, "indicator_name", "education_level", "indicator_value"
    )


def _fit_and_save(
    stages: Sequence[Estimator | Transformer],
    cohort_df: DataFrame,
    model_dir: str | None,
) -> tuple[str, ColumnParams]:
    """Fit and save a pipeline, and return its directory and fitted parameters."""
    model: PipelineModel = Pipeline(stages=list(stages)).fit(cohort_df)
    model_dir = resolve_target_path(cohort_df.sparkSession, model_dir, "preprocessing")
    fitted_params = get_fitted_params(model)
    save_model(cohort_df.sparkSession, model, model_dir, {"learned": fitted_params})
    return model_dir, fitted_params


def _fitted_params_to_df(
    spark: SparkSession, fitted_params: ColumnParams, param_types: Mapping[str, str]
) -> DataFrame:
    rows = [
        (feature, *(params[name] for name in param_types))
        for feature, params in fitted_params.items()
    ]
    return create_local_df(
        spark, rows, ", ".join(["feature string", *map(" ".join, param_types.items())])
    )
