"""Bootstrap confidence intervals for the AUC, resampled at the customer level.

This is the Poisson bootstrap of Chamandy et al., "Estimating Uncertainty for Massive Data Streams" (2012):
instead of sampling customers with replacement, every resample gives each a Poisson weight with mean 1.
The rows are sorted by score once, and each contiguous segment is aggregated for all resamples in one pass.
"""

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardmill.functions.sql_text import named_columns
from cardmill.ml.cohort import LABEL
from cardmill.ml.curves import compute_roc_points, compute_ks_auc
from cardmill.ml.training import SEED
from cardmill.operators.joins import join_null_safe
from cardmill.operators.ranking import with_running_totals

# Approximate number of weights a task holds in memory at a time.
_WEIGHTS_PER_BATCH = 2_000_000
# The Poisson(1) CDF, truncated where it becomes indistinguishable from 1 in double precision.
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(value) for value in range(18)])
_SEGMENT_SCHEMA = (
    "score double, positives array<double>, negatives array<double>, lead array<double>"
)


def bootstrap_auc(
    df: DataFrame, group_cols: Sequence[str], n_resamples: int, confidence: float
) -> DataFrame:
    """Return the exact `auc` and its confidence bounds `auc_low` and `auc_high` for each group with both classes.

    Weights come from a hash of the customer and the resample, so all rows of a customer share one weight and
    reruns are deterministic. Each resample's AUC is exact; resamples that lack a class are skipped.
    """
    tail_prob = (1 - confidence) / 2
    grouped_aucs = compute_resampled_aucs(df, group_cols, n_resamples).groupBy(
        *group_cols
    )
    bounds_df = grouped_aucs.agg(
        F.percentile("auc", [tail_prob, 1 - tail_prob]).alias("ends")
    )
    exact_auc_df = compute_ks_auc(compute_roc_points(df, group_cols), group_cols).where(
        "auc IS NOT NULL"
    )
    return join_null_safe(exact_auc_df, bounds_df, group_cols, "left").selectExpr(
        *group_cols,
        "auc",
        "coalesce(ends[0], auc) AS auc_low",
        "coalesce(ends[1], auc) AS auc_high",
    )


def compute_resampled_aucs(
    df: DataFrame, group_cols: Sequence[str], n_resamples: int
) -> DataFrame:
    """Compute the `auc` of each group for every resample (`draw`) that contains both classes."""
    hashed_df = df.select(
        *group_cols,
        "score",
        LABEL,
        F.xxhash64(F.lit(SEED), "customer_id").alias("customer"),
    )
    counts_df = hashed_df.groupBy(*hashed_df.columns).count()
    sorted_df = counts_df.repartitionByRange(
        *group_cols, "score", "customer"
    ).sortWithinPartitions(*group_cols, "score")
    schema = StructType(
        [*sorted_df.select(*group_cols).schema, *StructType.fromDDL(_SEGMENT_SCHEMA)]
    )
    segments_df = sorted_df.mapInPandas(
        _make_segment_aggregator(list(group_cols), n_resamples), schema
    )
    exploded_df = segments_df.selectExpr(
        *group_cols,
        "score",
        "posexplode(arrays_zip(positives, negatives, lead)) AS (draw, sums)",
    )
    # Rows with the same score may span several segments. They are ties, so they contribute nothing to `lead`.
    merged_df = exploded_df.groupBy(*group_cols, "draw", "score").agg(
        *named_columns(
            positives="sum(sums.positives)",
            negatives="sum(sums.negatives)",
            lead="sum(sums.lead)",
        )
    )
    cumulative_df = with_running_totals(
        merged_df, [*group_cols, "draw"], ["score"], ["negatives"]
    )
    totals_df = cumulative_df.groupBy(*group_cols, "draw").agg(
        *named_columns(
            lead="sum(lead + positives * (2 * negatives_through - negatives - negatives_total))",
            pairs="sum(positives) * sum(negatives)",
        )
    )
    return totals_df.where("pairs > 0").selectExpr(
        *group_cols, "draw", "(1 + lead / pairs) / 2 AS auc"
    )


def _make_segment_aggregator(
    group_cols: list[str], n_resamples: int
) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Build the `mapInPandas` function that reduces sorted rows to segments. It is nested so it is pickled by value.

    For every resample, a segment holds the weight of each class and `lead`, the weight of its concordant pairs minus
    that of its discordant pairs. A chunk's first and last scores may span other chunks, so each gets its own segment.
    """
    salts = np.random.default_rng(SEED).integers(
        2**64, size=n_resamples, dtype=np.uint64
    )
    chunk_size = max(_WEIGHTS_PER_BATCH // n_resamples, 1)

    def compute_poisson_weights(customer_hashes: np.ndarray) -> np.ndarray:
        hashes = customer_hashes.view(np.uint64)[:, None] ^ salts
        # SplitMix64 finaliser.
        hashes = (hashes ^ (hashes >> 30)) * 0xBF58476D1CE4E5B9
        hashes = (hashes ^ (hashes >> 27)) * 0x94D049BB133111EB
        return np.searchsorted(_POISSON_CDF, hashes / 2.0**64).astype(float)

    def iter_segments(chunk: pd.DataFrame) -> Iterator[tuple]:
        weights = (
            compute_poisson_weights(chunk["customer"].to_numpy())
            * chunk[["count"]].to_numpy()
        )
        scores, first_indices = np.unique(chunk["score"], return_index=True)
        positives = np.add.reduceat(weights * chunk[[LABEL]].to_numpy(), first_indices)
        negatives = np.add.reduceat(weights, first_indices) - positives
        boundaries = sorted({0, 1, len(scores) - 1, len(scores)})
        for start, end in zip(boundaries, boundaries[1:], strict=False):
            pos_weights = positives[start:end]
            neg_weights = negatives[start:end]
            net_concordant = pos_weights * (
                2 * neg_weights.cumsum(axis=0) - neg_weights - neg_weights.sum(axis=0)
            )
            yield scores[start], pos_weights.sum(axis=0), neg_weights.sum(
                axis=0
            ), net_concordant.sum(axis=0)

    def aggregate_segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for group_key, group_pdf in batch.groupby(group_cols, dropna=False):
                chunks = (
                    group_pdf.iloc[start : start + chunk_size]
                    for start in range(0, len(group_pdf), chunk_size)
                )
                records = [
                    (*group_key, *segment)
                    for chunk in chunks
                    for segment in iter_segments(chunk)
                ]
                yield pd.DataFrame(
                    records,
                    columns=[*group_cols, "score", "positives", "negatives", "lead"],
                )

    return aggregate_segments
