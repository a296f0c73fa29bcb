"""Exact quantiles for groups of any size.

Spark's `percentile` holds all of a group's values in one buffer, and `percentile_approx` is not exact.
An interpolated quantile lies at zero-based position `share * (n - 1)` in the sorted values. A stepped (discrete)
quantile is the smallest value whose cumulative distribution is at least `share`.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardmill.functions.sql_text import named_columns
from cardmill.operators.joins import broadcast_if_small
from cardmill.operators.ranking import (
    with_running_totals,
    with_running_totals_by_window,
)
from cardmill.settings import SORT_IN_TASK_ROWS

QuantileSpec = Mapping[str, float]


def interpolated_quantile(share: float) -> str:
    """Build the SQL aggregate for an interpolated quantile of `value`, given running totals of its frequency `n`."""
    numerator, denominator = _as_fraction(share)
    lower = (
        f"min(IF(n_through * {denominator} > (n_total - 1) * {numerator}, value, NULL))"
    )
    upper = f"min(IF((n_through - 1) * {denominator} >= (n_total - 1) * {numerator}, value, NULL))"
    return f"({lower} + ({upper} - {lower}) * int((max(n_total) - 1) * {numerator} % {denominator}) / {denominator})"


def stepped_quantile(share: float) -> str:
    """Build the SQL aggregate for a discrete quantile of `value`, given running totals of its frequency `n`."""
    numerator, denominator = _as_fraction(share)
    return f"min(IF(n_through * {denominator} >= n_total * {numerator}, value, NULL))"


def exact_quantiles(
    df: DataFrame,
    groups: Sequence[str],
    value: str,
    quantiles: QuantileSpec,
    *,
    interpolate: bool = True,
    weight: str = "1L",
) -> DataFrame:
    """Compute exact quantiles by sorting distinct values, with one column for each of `quantiles`.

    Returns one row per group that has non-null values. `df` is read once. `weight` is a SQL expression for
    each row's frequency. Decimals are interpolated as decimals.
    """
    values_df = df.selectExpr(*groups, f"{value} AS value", f"{weight} AS n").filter(
        "value IS NOT NULL"
    )
    counts_df = values_df.groupBy(*groups, "value").agg(*named_columns(n="sum(n)"))
    return _aggregate_quantiles(
        with_running_totals(counts_df, groups, ["value"], ["n"]),
        groups,
        quantiles,
        interpolate,
    )


def describe_values(
    values_df: DataFrame,
    quantiles: QuantileSpec,
    most_rows: int,
    *,
    interpolate: bool = True,
    **extra_aggs: str,
) -> DataFrame:
    """Compute quantiles of the double `value`, plus the SQL `extra_aggs`, per integer `place` (see `melt`).

    Intended for values that are cheaper to rescan than to sort, such as the columns of a stored table.
    `most_rows` is an upper bound on the rows per `place`, taken from an actual count. If it is small, each
    group is collected and sorted as a single array.
    """
    if most_rows <= SORT_IN_TASK_ROWS.of(values_df.sparkSession):
        collected_df = values_df.groupBy("place").agg(
            *named_columns(**extra_aggs, ordered="sort_array(collect_list(value))")
        )
        quantile_cols = {
            name: _quantile_from_array(F.col("ordered"), share, interpolate)
            for name, share in quantiles.items()
        }
        return collected_df.select(
            "place", *extra_aggs, *named_columns(**quantile_cols)
        )
    quantiles_df = _aggregate_quantiles(
        _rank_quantile_candidates(values_df, quantiles),
        ["place"],
        quantiles,
        interpolate,
    )
    return (
        values_df.groupBy("place")
        .agg(*named_columns(**extra_aggs))
        .join(quantiles_df, "place", "left")
        if extra_aggs
        else quantiles_df
    )


def _rank_quantile_candidates(
    values_df: DataFrame, quantiles: QuantileSpec
) -> DataFrame:
    """Return only the values near the requested quantiles, with running totals relative to the whole group.

    A histogram identifies the bins that contain the target ranks. Only those bins are sorted, typically a few
    percent of the data.
    """
    binned_df = values_df.filter("value IS NOT NULL").withColumn(
        "band", _histogram_bin(F.col("value"))
    )
    bin_keys = ["place", "band"]
    histogram = with_running_totals_by_window(
        binned_df.groupBy(*bin_keys).agg(*named_columns(n="count(*)")),
        ["place"],
        ["band"],
        ["n"],
    )
    contains_target_rank = " OR ".join(
        f"n_total * {numerator} div {denominator} BETWEEN n_through - n - 1 AND n_through"
        for numerator, denominator in map(_as_fraction, quantiles.values())
    )
    target_bins = histogram.filter(contains_target_rank).selectExpr(
        *bin_keys, "n_through - n AS below_band", "n_total AS in_place"
    )
    candidates_df = binned_df.join(broadcast_if_small(target_bins), bin_keys)
    counts_df = candidates_df.groupBy(*bin_keys, "below_band", "in_place", "value").agg(
        *named_columns(n="count(*)")
    )
    ranked_df = with_running_totals(counts_df, bin_keys, ["value"], ["n"])
    return ranked_df.selectExpr(
        "place", "value", "below_band + n_through AS n_through", "in_place AS n_total"
    )


def _histogram_bin(value: Column) -> Column:
    """Map a value monotonically to one of fewer than 50,000 bins. For typical amounts, a bin is a few percent wide."""
    eighth_root = F.sqrt(F.sqrt(F.sqrt(F.least(F.abs(value), F.lit(1e18)))))
    return (F.signum(value) * eighth_root * 128).cast("int")


def _aggregate_quantiles(
    ranked_df: DataFrame,
    groups: Sequence[str],
    quantiles: QuantileSpec,
    interpolate: bool,
) -> DataFrame:
    quantile_fn = interpolated_quantile if interpolate else stepped_quantile
    return ranked_df.groupBy(*groups).agg(
        *named_columns(
            **{name: quantile_fn(share) for name, share in quantiles.items()}
        )
    )


def _quantile_from_array(
    sorted_values: Column, share: float, interpolate: bool
) -> Column:
    numerator, denominator = _as_fraction(share)
    size = F.array_size(sorted_values).cast("bigint")
    if not interpolate:
        return F.get(
            sorted_values,
            F.greatest(F.ceil(size * numerator / denominator) - 1, F.lit(0)),
        )
    position = (size - 1) * numerator / denominator
    lower = F.get(sorted_values, F.floor(position))
    upper = F.get(sorted_values, F.ceil(position))
    return lower + (upper - lower) * (position % 1)


def _as_fraction(share: float) -> tuple[int, int]:
    """Convert `share` to an integer ratio so ranks compare exactly; in floating point, 0.07 * 100 exceeds 7."""
    if not 0 <= share <= 1:
        raise ValueError(f"A quantile must lie between 0 and 1, not {share}")
    return Fraction(share).limit_denominator(100_000).as_integer_ratio()
