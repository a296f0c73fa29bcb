"""Preprocessing stages that learn a few parameters per column from the training data.

Each is an `Estimator` that fits to a plain `SQLTransformer` with those parameters inlined as literals. A saved
model therefore contains only built-in Spark stages, and loads in any Spark program, with or without this library.
A value counts as missing if it is null or not finite.
"""

from abc import abstractmethod
from collections.abc import Mapping, Sequence
from typing import Any, Literal

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmill.errors import DataCheckError
from cardmill.functions.measures import outlier_bounds
from cardmill.functions.sql_text import finite, literal, named_columns, quote_identifier
from cardmill.operators.columns import melt
from cardmill.operators.quantiles import describe_values

# The source system's code for an unknown category, and the level it is normalised to.
UNKNOWN_CODE = 99
UNKNOWN_LEVEL = "9999"
MAX_LEVELS = 1000
# Fusing steps that each set more columns than this generates a method too large for the JVM to compile.
_MAX_FUSED_COLUMNS = 8

ColumnParams = dict[str, dict[str, Any]]
FillRule = Literal["max", "mean"] | float


class FittedStep(SQLTransformer):
    """Sets columns to SQL expressions. `learned` holds the fitted parameters by column and is not saved."""

    def __init__(
        self,
        expressions: Mapping[str, str],
        existing_cols: Sequence[str],
        learned: ColumnParams | None = None,
    ) -> None:
        replaced_sql = ", ".join(
            quote_identifier(column)
            for column in expressions
            if column in existing_cols
        )
        output_exprs = [
            f"{expression} AS {quote_identifier(column)}"
            for column, expression in _prevent_codegen_fusion(expressions).items()
        ]
        passthrough_sql = f"* EXCEPT ({replaced_sql})" if replaced_sql else "*"
        super().__init__(
            statement=f"SELECT {', '.join([passthrough_sql, *output_exprs])} FROM __THIS__"
        )
        self.learned = learned or {}


class PreprocessingStep(Estimator):
    """Base class for stages that learn per-column parameters and then apply them row by row."""

    @abstractmethod
    def learn(self, df: DataFrame) -> ColumnParams:
        """Compute the fitted parameters for each output column."""

    @abstractmethod
    def expression(self, column: str, params: Mapping[str, Any]) -> str:
        """Build the SQL expression for one output column from its fitted parameters."""

    def _fit(self, dataset: DataFrame) -> FittedStep:
        learned = self.learn(dataset)
        expressions = {
            column: self.expression(column, params)
            for column, params in learned.items()
        }
        return FittedStep(expressions, dataset.columns, learned)


class MissingValueImputer(PreprocessingStep):
    """Fills each column's missing values with its training maximum, its training mean or a constant.

    `fallback` is used when a column has no training values to compute the statistic from.
    """

    def __init__(
        self, rules: Mapping[str, FillRule], fallback: float | None = None
    ) -> None:
        super().__init__()
        if unknown := {rule for rule in rules.values() if isinstance(rule, str)} - {
            "max",
            "mean",
        }:
            raise ValueError(
                f"A fill rule must be 'max', 'mean' or a number, not {unknown}"
            )
        self.rules = dict(rules)
        self.fallback = fallback

    def learn(self, df: DataFrame) -> ColumnParams:
        stats = _compute_column_stats(
            df,
            list(self.rules),
            missing="count_if(value IS NULL)",
            max="max(value)",
            mean="avg(value)",
        )
        learned = {}
        for column, rule in self.rules.items():
            fill_value = stats[column][rule] if isinstance(rule, str) else float(rule)
            learned[column] = {
                "n_missing": stats[column]["missing"] or 0,
                "fill_value": self.fallback if fill_value is None else fill_value,
            }
        return learned

    def expression(self, column: str, params: Mapping[str, Any]) -> str:
        return finite(column, otherwise=params["fill_value"])


class OutlierCapper(PreprocessingStep):
    """Clips values to the outlier bounds derived from the training quantiles `percentile` and 1 - `percentile`.

    If the quantiles are equal, as in a column of mostly zeros, the column becomes constant. By default they are
    exact and interpolated. Setting `accuracy` uses a sketch instead, which avoids sorting the values and has a
    relative rank error of at most about 1 / `accuracy`.
    """

    def __init__(
        self,
        columns: Sequence[str],
        percentile: float = 0.25,
        accuracy: int | None = None,
    ) -> None:
        super().__init__()
        if not 0 <= percentile <= 0.5:
            raise ValueError(
                f"The lower percentile must lie between 0 and 0.5, not {percentile}"
            )
        self.columns = list(columns)
        self.shares = {"q1": percentile, "q3": 1 - percentile}
        self.accuracy = accuracy

    def learn(self, df: DataFrame) -> ColumnParams:
        melted_df = melt(df, [], self.columns)
        if self.accuracy is None:
            quantiles_df = describe_values(melted_df, self.shares, df.count())
        else:
            approx_quantiles = F.percentile_approx(
                "value", list(self.shares.values()), self.accuracy
            )
            quantiles_df = melted_df.groupBy("place").agg(
                *named_columns(
                    q1=approx_quantiles[0],
                    q3=approx_quantiles[1],
                    n_values="count(value)",
                )
            )
        learned = _key_by_column(quantiles_df, self.columns)
        for params in learned.values():
            bounds = (
                (None, None)
                if params["q1"] is None
                else outlier_bounds(params["q1"], params["q3"])
            )
            params["lower_bound"], params["upper_bound"] = bounds
        return learned

    def expression(self, column: str, params: Mapping[str, Any]) -> str:
        value = quote_identifier(column)
        lower = literal(params["lower_bound"])
        upper = literal(params["upper_bound"])
        return f"IF({value} IS NULL, NULL, least(greatest({value}, {lower}), {upper}))"


class Standardizer(PreprocessingStep):
    """Subtracts the training mean and divides by the population standard deviation, or by 1 for a constant column."""

    def __init__(self, columns: Sequence[str]) -> None:
        super().__init__()
        self.columns = list(columns)

    def learn(self, df: DataFrame) -> ColumnParams:
        # Floating-point sums accumulate rounding error, so detect constant columns by comparing min and max.
        return _compute_column_stats(
            df,
            self.columns,
            center="IF(min(value) = max(value), min(value), avg(value))",
            scale="IF(min(value) = max(value) OR stddev_pop(value) = 0, 1D, stddev_pop(value))",
        )

    def expression(self, column: str, params: Mapping[str, Any]) -> str:
        return f"({quote_identifier(column)} - {literal(params['center'])}) / {literal(params['scale'])}"


class IndicatorEncoder(PreprocessingStep):
    """One-hot encodes a column as a 0/1 `<column>_<level>` per training level. Unseen levels encode as all zeros."""

    def __init__(self, column: str) -> None:
        super().__init__()
        self.column = column

    def learn(self, df: DataFrame) -> ColumnParams:
        levels = (
            df.select(self.column)
            .dropna()
            .distinct()
            .orderBy(self.column)
            .limit(MAX_LEVELS + 1)
            .collect()
        )
        if len(levels) > MAX_LEVELS:
            raise DataCheckError(
                f"{self.column} has over {MAX_LEVELS} levels, too many for a category"
            )
        return {f"{self.column}_{level}": {"level": level} for (level,) in levels}

    def expression(self, column: str, params: Mapping[str, Any]) -> str:
        return f"int({quote_identifier(self.column)} <=> {literal(params['level'])})"


def normalize_category(*columns: str) -> FittedStep:
    """Build a stage that casts category codes to integer strings, mapping null and `UNKNOWN_CODE` to `UNKNOWN_LEVEL`."""
    expressions = {
        column: f"coalesce(string(nullif(bigint({finite(column)}), {UNKNOWN_CODE})), '{UNKNOWN_LEVEL}')"
        for column in columns
    }
    return FittedStep(expressions, columns)


def get_fitted_params(model: PipelineModel) -> ColumnParams:
    """Merge the parameters of all stages by column. The pipeline must be freshly fitted, not loaded from storage."""
    merged: ColumnParams = {}
    for stage in model.stages:
        for column, params in (
            stage.learned if isinstance(stage, FittedStep) else {}
        ).items():
            merged.setdefault(column, {}).update(params)
    return merged


def _prevent_codegen_fusion(expressions: Mapping[str, str]) -> Mapping[str, str]:
    """Return equivalent expressions that keep whole-stage codegen from fusing a wide step with its neighbours.

    A projection that contains a lambda is generated as many short methods instead of one long one. Unlike a
    Spark config setting, this is saved with the model, so it takes effect in any session that applies it.
    """
    if len(expressions) <= _MAX_FUSED_COLUMNS:
        return expressions
    column, expression = next(iter(expressions.items()))
    return {**expressions, column: f"transform(array({expression}), _same -> _same)[0]"}


def _compute_column_stats(
    df: DataFrame, columns: Sequence[str], **aggregates: str
) -> ColumnParams:
    """Compute the given aggregates of `value` for every column in one pass."""
    return _key_by_column(
        melt(df, [], columns).groupBy("place").agg(*named_columns(**aggregates)),
        columns,
    )


def _key_by_column(stats_df: DataFrame, columns: Sequence[str]) -> ColumnParams:
    stat_names = stats_df.drop("place").columns
    stats_by_index = {
        row["place"]: {name: row[name] for name in stat_names}
        for row in stats_df.collect()
    }
    return {
        column: stats_by_index.get(index, dict.fromkeys(stat_names))
        for index, column in enumerate(columns)
    }
