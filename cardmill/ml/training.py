"""The two model families, with helpers for training and scoring a single model."""

import math
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    LogisticRegressionModel,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardmill.functions.sql_text import quote_identifier
from cardmill.ml.cohort import LABEL, ROW_KEY, count_classes
from cardmill.ml.elimination import FeatureEliminationResult, eliminate_features
from cardmill.ml.preprocessing import (
    MissingValueImputer,
    FillRule,
    FittedStep,
    IndicatorEncoder,
    OutlierCapper,
    Standardizer,
    get_fitted_params,
    normalize_category,
)
from cardmill.operators.columns import select_by_name
from cardmill.sources.schemas import NUMERIC_INPUTS
from cardmill.workspace import materialize

# Random seed used throughout training.
SEED = 20250215
CATEGORY_COLUMN = "education"
# Features of the propensity model: the numeric inputs plus the indicator for education level 4.
MODEL_INPUTS = (*NUMERIC_INPUTS, "education_4")
# A missing `days_from` value means the event never happened, so impute the training maximum. Impute 0 elsewhere.
FILL_RULES: dict[str, FillRule] = {
    **dict.fromkeys(NUMERIC_INPUTS, 0.0),
    **dict.fromkeys(select_by_name(NUMERIC_INPUTS, contains="days_from"), "max"),
}

# A fit runs hundreds of short jobs, so below `_MIN_TASK_ROWS` the task overhead outweighs the extra parallelism.
_MIN_TASK_ROWS, _MAX_TASK_ROWS = 10_000, 1_000_000
# Once a fit has this many tasks, more are added only when each has reached `_MAX_TASK_ROWS`.
_SMALL_TASKS = 16
# Each fit may use this many small tasks, regardless of how many fits run concurrently.
_OWN_TASKS = 2

Hyperparameters = Mapping[str, Any]

# Hyperparameters of the boosted trees that rank the features in each elimination round.
ELIMINATION_TREE_PARAMS: Hyperparameters = {"n_trees": 10, "max_depth": 3}


def build_numeric_steps(fill_mean: Sequence[str] = ()) -> list[Estimator]:
    """Build the stages that impute, cap and scale the numeric inputs. Those in `fill_mean` are mean-imputed."""
    if unknown := set(fill_mean) - set(NUMERIC_INPUTS):
        raise ValueError(f"There are no numeric inputs called {sorted(unknown)}")
    rules = FILL_RULES | dict.fromkeys(fill_mean, "mean")
    return [
        MissingValueImputer(rules),
        OutlierCapper(NUMERIC_INPUTS),
        Standardizer(NUMERIC_INPUTS),
    ]


def build_category_steps() -> list[Estimator | Transformer]:
    """Build the stages that normalise and one-hot encode the categorical column."""
    return [normalize_category(CATEGORY_COLUMN), IndicatorEncoder(CATEGORY_COLUMN)]


def tree_steps(fill_mean: Sequence[str] = ()) -> list[Estimator | Transformer]:
    """Build the preprocessing stages for the tree family."""
    return [*build_numeric_steps(fill_mean), *build_category_steps()]


def linear_steps() -> list[Estimator | Transformer]:
    """Build the preprocessing stages for the linear family, without capping or scaling."""
    return [MissingValueImputer(FILL_RULES), *build_category_steps()]


def boosted_trees(
    n_trees: int = 100,
    max_depth: int = 5,
    step_size: float = 0.1,
    inputs_per_split: str = "all",
) -> GBTClassifier:
    """Build a gradient-boosted tree classifier. Leaf values have no penalty, so a minimum leaf size regularises it."""
    return GBTClassifier(
        labelCol=LABEL,
        maxIter=n_trees,
        maxDepth=max_depth,
        stepSize=step_size,
        featureSubsetStrategy=inputs_per_split,
        minInstancesPerNode=20,
        seed=SEED,
    )


def logistic(penalty: float = 1e-4, l1_share: float = 0.0) -> LogisticRegression:
    """Build a logistic regression. The penalty applies to standardised features; coefficients use the original scale."""
    return LogisticRegression(
        labelCol=LABEL, regParam=penalty, elasticNetParam=l1_share
    )


@dataclass(frozen=True)
class Family:
    """A model family: its preprocessing stages, input features (None for all) and classifier factory.

    If `elimination` is set to tree hyperparameters, every fit first eliminates half the features using its own
    training data. `n_fits` is the number of concurrent fits; see `repartition_for_fit`.
    """

    name: str
    steps: Callable[[], list[Estimator | Transformer]]
    classifier: Callable[..., Estimator]
    inputs: Sequence[str] | None = None
    elimination: Hyperparameters | None = None
    n_fits: int = 1

    def __post_init__(self) -> None:
        non_numeric = set(self.inputs or ()) - set(NUMERIC_INPUTS)
        if unknown := sorted(
            name
            for name in non_numeric
            if not re.fullmatch(f"{CATEGORY_COLUMN}_-?[0-9]+", name)
        ):
            raise ValueError(f"There are no inputs called {unknown}")

    def with_inputs(self, inputs: Sequence[str] | None) -> "Family":
        """Return a copy that uses exactly these inputs, or this family unchanged if none are given."""
        return replace(self, inputs=tuple(dict.fromkeys(inputs))) if inputs else self

    def eliminating(
        self, tree_params: Hyperparameters = ELIMINATION_TREE_PARAMS
    ) -> "Family":
        """Return a copy that selects half of all candidate features by recursive feature elimination."""
        return replace(self, inputs=None, elimination=tree_params)

    def fit_preparation(self, df: DataFrame) -> PipelineModel:
        """Fit the pipeline that transforms modelling-table rows into the vector column `features`."""
        preprocessor = Pipeline(stages=self.steps()).fit(df)
        if self.elimination is None:
            return _append_assembler_stages(preprocessor, self.inputs)
        return _append_assembler_stages(
            preprocessor, sorted(self._eliminate(preprocessor, df).importance)
        )

    def eliminate(self, df: DataFrame) -> FeatureEliminationResult:
        """Return the result of the feature elimination that `fit_preparation` runs on `df`."""
        return self._eliminate(Pipeline(stages=self.steps()).fit(df), df)

    def fit(
        self, cohort_df: DataFrame, hyperparameters: Hyperparameters | None = None
    ) -> PipelineModel:
        """Fit the preprocessing and the classifier on labelled rows and return them as one pipeline model."""
        train_df = repartition_for_fit(
            cohort_df, ROW_KEY, sum(count_classes(cohort_df)), self.n_fits
        )
        feature_pipeline = self.fit_preparation(train_df)
        # Materialise so that the training tasks do not each carry the whole preprocessing lineage.
        features_df = materialize(
            feature_pipeline.transform(train_df).select("features", LABEL)
        )
        return PipelineModel(
            [
                *feature_pipeline.stages,
                self.classifier(**(hyperparameters or {})).fit(features_df),
            ]
        )

    def _eliminate(
        self, preprocessor: PipelineModel, df: DataFrame
    ) -> FeatureEliminationResult:
        feature_pipeline = _append_assembler_stages(preprocessor, self.inputs)
        candidates = get_feature_names(feature_pipeline)
        n_rows = sum(count_classes(df))
        features_df = feature_pipeline.transform(df).select(*ROW_KEY, "features", LABEL)
        train_df = repartition_for_fit(features_df, ROW_KEY, n_rows, self.n_fits)
        return eliminate_features(
            train_df,
            candidates,
            boosted_trees(**self.elimination),
            len(candidates) // 2,
        )


BOOSTED_TREES = Family("boosted_trees", tree_steps, boosted_trees, MODEL_INPUTS)
LOGISTIC = Family("logistic", linear_steps, logistic)
MODEL_FAMILIES = {family.name: family for family in (BOOSTED_TREES, LOGISTIC)}


def repartition_for_fit(
    df: DataFrame, key_cols: Sequence[str], n_rows: int, n_fits: int = 1
) -> DataFrame:
    """Repartition, sort and materialise `df` deterministically for an iterative fit.

    The layout depends only on `n_rows`, the unique `key_cols` and `n_fits`. Spark samples per partition, so this
    is required for a seed to give the same fit on every cluster. Concurrent fits share the cores, so a higher
    `n_fits` gives each fit fewer, larger partitions.
    """
    n_small_tasks = n_rows // _MIN_TASK_ROWS
    n_tasks_per_fit = min(
        n_small_tasks, max(n_small_tasks // n_fits, _OWN_TASKS), _SMALL_TASKS
    )
    n_partitions = max(n_tasks_per_fit, math.ceil(n_rows / _MAX_TASK_ROWS), 1)
    return materialize(
        df.repartition(n_partitions, *key_cols).sortWithinPartitions(*key_cols)
    )


def get_feature_names(model: PipelineModel) -> list[str]:
    """Return the feature names in the order of the model's feature vector."""
    return next(
        stage for stage in model.stages if isinstance(stage, VectorAssembler)
    ).getInputCols()


def predict_score(
    model: Transformer,
    df: DataFrame,
    keep_cols: Sequence[str],
    output_col: str = "score",
) -> DataFrame:
    """Return `keep_cols` and the predicted probability of label 1. `model` may be a pipeline or a bare classifier."""
    *feature_stages, classifier = (
        model.stages if isinstance(model, PipelineModel) else [model]
    )
    features_df = PipelineModel(feature_stages).transform(df)
    if isinstance(classifier, LogisticRegressionModel):
        return features_df.select(
            *keep_cols, _logistic_probability(classifier).alias(output_col)
        )
    return classifier.transform(features_df).select(
        *keep_cols, vector_to_array("probability")[1].alias(output_col)
    )


def _append_assembler_stages(
    preprocessor: PipelineModel, inputs: Sequence[str] | None
) -> PipelineModel:
    """Extend `preprocessor` with stages that assemble `inputs` (by default all its fitted columns) into `features`."""
    available_cols = list(get_fitted_params(preprocessor))
    inputs = list(inputs or available_cols)
    # Columns with no training values and levels unseen in training carry no signal, so fill them with 0.
    fill_exprs = {
        name: (
            f"coalesce({quote_identifier(name)}, 0)" if name in available_cols else "0"
        )
        for name in inputs
    }
    assembler = VectorAssembler(inputCols=inputs, outputCol="features")
    return PipelineModel(
        [*preprocessor.stages, FittedStep(fill_exprs, available_cols), assembler]
    )


def _logistic_probability(model: LogisticRegressionModel) -> Column:
    """Build the model's predicted probability as a plain column expression.

    A freshly fitted model references its session, which Spark 4.1 cannot serialise once it has observed metrics.
    """
    terms = F.zip_with(
        vector_to_array("features"),
        F.lit(model.coefficients.toArray()),
        lambda x, w: x * w,
    )
    margin = F.aggregate(terms, F.lit(model.intercept), lambda acc, term: acc + term)
    return 1 / (1 + F.exp(-margin))
