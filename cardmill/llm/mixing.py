"""Corpus sampling that meets target token shares in several dimensions at once, using only DataFrame functions.

Documents are aggregated into cells, one per combination of levels, such as a source, a language and a topic.
Iterative proportional fitting (Deming and Stephan, 1940) scales the cells' token counts to each dimension's targets
in turn until convergence. A cell's sampling rate is its fitted token count divided by its actual token count.
"""

import logging
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardmill.operators.joins import broadcast_if_small, join_null_safe
from cardmill.settings import SORT_IN_TASK_ROWS
from cardmill.workspace import materialize_as_table

TOKEN_SHARE = 0.5
TOLERANCE = 1e-6
MAX_SWEEPS = 60
SEED = 20250215

_SWEEPS_BETWEEN_CHECKS = 5
_log = logging.getLogger(__name__)


class TemperedTarget(NamedTuple):
    """Target shares proportional to a power of each level's token count: 1 keeps the distribution, 0 is uniform."""

    exponent: float


# Either explicit weights by level (None is the null level; unlisted levels get weight 0) or a tempered target.
Target = Mapping[object, float] | TemperedTarget


def fit_sampling_rates(
    docs: DataFrame,
    targets: Mapping[str, Target],
    token_share: float = TOKEN_SHARE,
    tolerance: float = TOLERANCE,
    max_sweeps: int = MAX_SWEEPS,
) -> DataFrame:
    """Return `levels`, `n_tokens` and the sampling `rate` for each combination of values in the `targets` columns.

    `docs` must have `n_tokens`; null and negative values count as 0. The sample will have `token_share` of all tokens.
    Null is treated as a regular level. Weights are relative, and are normalized over the levels that have tokens.
    If the corpus cannot meet all targets at once, a warning is logged and the first dimension is met exactly.
    """
    if not targets or token_share < 0:
        raise ValueError(
            "Mixing needs at least one target, and a share of the tokens that is not negative."
        )
    level_names = [f"level_{index}" for index in range(len(targets))]
    level_columns = [
        F.col(column).alias(name)
        for column, name in zip(targets, level_names, strict=True)
    ]
    cells = materialize_as_table(
        docs.groupBy(*level_columns).agg(
            F.sum(F.greatest("n_tokens", F.lit(0))).alias("n_tokens")
        )
    )
    n_cells, n_tokens = cells.agg(
        F.count("*"), F.coalesce(F.sum("n_tokens"), F.lit(0))
    ).first()
    fitter = _RakingFitter(
        level_names, in_one_task=n_cells <= SORT_IN_TASK_ROWS.of(docs.sparkSession)
    )
    fitted = fitter.fit(
        fitter.with_targets(cells, list(targets.values())), tolerance, max_sweeps
    )
    # Round so that floating-point summation order across tasks does not affect which documents are sampled.
    rate = F.round(
        F.coalesce(
            F.try_divide(F.col("share") * token_share * n_tokens, "n_tokens"),
            F.lit(0.0),
        ),
        10,
    )
    levels_struct = F.struct(
        *(
            F.col(name).alias(column)
            for column, name in zip(targets, level_names, strict=True)
        )
    )
    return fitted.select(levels_struct.alias("levels"), "n_tokens", rate.alias("rate"))


def sample_at_rates(docs: DataFrame, rates: DataFrame, seed: int = SEED) -> DataFrame:
    """Sample documents at the `rates` from `fit_sampling_rates`, adding `rate` and the 1-based draw number `copy`.

    A rate up to 1 is the inclusion probability. A higher rate oversamples the cell: each row is emitted floor(rate)
    times, and once more with probability equal to the fractional part. Sampling hashes the seed, `doc_id` and
    `text`, so reruns are deterministic and duplicate rows get the same outcome.
    """
    levels = F.struct(*rates.schema["levels"].dataType.names).alias("levels")
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) / 2**53
    )
    nested = docs.select(F.struct("*").alias("row"), levels, uniform.alias("uniform"))
    with_rates = nested.join(
        broadcast_if_small(rates.select("levels", "rate")), "levels"
    )
    n_copies = F.floor(F.col("rate") + F.col("uniform"))
    sampled = with_rates.withColumn(
        "copy", F.explode(F.when(n_copies > 0, F.sequence(F.lit(1), n_copies)))
    )
    row = F.col("row").withField("rate", F.col("rate")).withField("copy", F.col("copy"))
    return sampled.select(row.alias("row")).select("row.*")


def mix_to_targets(
    docs: DataFrame,
    targets: Mapping[str, Target],
    token_share: float = TOKEN_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Run `fit_sampling_rates`, then `sample_at_rates`. The documents are scanned twice and never collected."""
    return sample_at_rates(docs, fit_sampling_rates(docs, targets, token_share), seed)


class _RakingFitter(NamedTuple):
    """Fits each cell's `share` by raking. Sums use a single-task window if cells are few, else aggregation and join."""

    levels: Sequence[str]
    in_one_task: bool

    def with_targets(self, cells: DataFrame, targets: Sequence[Target]) -> DataFrame:
        """Add each cell's initial `share` and, as `<level>_target`, the target share of each of its levels."""
        is_eligible = F.col("n_tokens") > 0
        for level, target in zip(self.levels, targets, strict=True):
            if not isinstance(target, TemperedTarget):
                is_eligible &= _lookup_target_weight(level, target) > 0
        cells = cells.withColumn(
            "share", F.when(is_eligible, F.col("n_tokens")).otherwise(0).cast("double")
        )
        for level, target in zip(self.levels, targets, strict=True):
            total = F.col("total")
            weight = (
                F.pow(total, target.exponent)
                if isinstance(target, TemperedTarget)
                else _lookup_target_weight(level, target)
            )
            # Split each level's weight proportionally among its cells, so the sum over cells equals that over levels.
            weight_columns = {
                "weight": weight,
                "part": F.try_divide(weight * F.col("share"), total),
            }
            weighted = self._with_total(cells, "share", F.col(level)).withColumns(
                weight_columns
            )
            with_total_weight = self._with_total(weighted, "part", F.lit(0))
            cells = with_total_weight.withColumn(
                f"{level}_target", F.try_divide("weight", total)
            ).drop("weight", "part")
        return cells

    def fit(self, cells: DataFrame, tolerance: float, max_sweeps: int) -> DataFrame:
        """Iterate until all scaling factors in a sweep are within `tolerance` of 1, or `max_sweeps` is reached."""
        error = 0.0
        for completed_sweeps in range(0, max(max_sweeps, 1), _SWEEPS_BETWEEN_CHECKS):
            for _ in range(
                max(min(_SWEEPS_BETWEEN_CHECKS, max_sweeps - completed_sweeps), 1)
            ):
                cells = self._sweep(cells)
            cells = materialize_as_table(cells)
            (error,) = cells.agg(F.coalesce(F.max("error"), F.lit(0.0))).first()
            if error <= tolerance:
                return cells
        _log.warning(
            "The corpus cannot meet all targets at once: a share is off by %.2f%%",
            100 * error,
        )
        return cells

    def _sweep(self, cells: DataFrame) -> DataFrame:
        cells = cells.withColumn("error", F.lit(0.0))
        for level in reversed(self.levels):
            factor = F.coalesce(F.try_divide(f"{level}_target", "total"), F.lit(1.0))
            updated_columns = {
                "share": F.col("share") * factor,
                "error": F.greatest("error", F.abs(factor - 1)),
            }
            cells = self._with_total(cells, "share", F.col(level)).withColumns(
                updated_columns
            )
        return cells

    def _with_total(
        self, cells: DataFrame, value_column: str, group_key: Column
    ) -> DataFrame:
        """Set `total` to the sum of `value_column` over the cells with the same `group_key`."""
        cells = cells.drop("total").withColumn("group", group_key)
        if self.in_one_task:
            return (
                cells.coalesce(1)
                .withColumn(
                    "total", F.sum(value_column).over(Window.partitionBy("group"))
                )
                .drop("group")
            )
        cells = materialize_as_table(cells)
        totals = broadcast_if_small(
            cells.groupBy("group").agg(F.sum(value_column).alias("total"))
        )
        return join_null_safe(cells, totals, ["group"], "inner").drop("group")


def _lookup_target_weight(level: str, weights: Mapping[object, float]) -> Column:
    if min(weights.values(), default=0) < 0:
        raise ValueError("A target weight must not be negative.")
    cases = (
        F.when(F.col(level).eqNullSafe(value), float(weight))
        for value, weight in weights.items()
    )
    return F.coalesce(*cases, F.lit(0.0))
