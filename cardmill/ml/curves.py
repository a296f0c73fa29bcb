"""The exact ROC curve and the metrics derived from it.

Input rows need a 0/1 label and a finite `score`. Pair counts use 38-digit decimals, because
they overflow a 64-bit integer at a few billion rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmill.functions.numbers import safe_divide
from cardmill.functions.sql_text import finite, named_columns
from cardmill.ml.cohort import LABEL, has_label
from cardmill.operators.ranking import (
    with_running_totals,
    with_running_totals_by_window,
)

CLASS_COUNT_COLUMNS = ("positives", "negatives")


def filter_finite_scores(df: DataFrame) -> DataFrame:
    """Drop rows whose `score` is null, NaN or infinite."""
    return df.filter(f"{finite('score')} IS NOT NULL")


def labelled_scores(df: DataFrame) -> DataFrame:
    """Keep the rows usable for evaluation: those with a finite `score` and a 0/1 label."""
    return filter_finite_scores(df).filter(has_label())


def count_classes_by_score(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count the `positives` and `negatives` for each group and distinct score."""
    count_exprs = named_columns(
        positives=f"count_if({LABEL} = 1)", negatives=f"count_if({LABEL} = 0)"
    )
    return df.groupBy(*group_cols, "score").agg(*count_exprs)


def compute_roc_points(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return `count_classes_by_score` with running totals by descending score: the true and false positive counts."""
    return with_running_totals(
        count_classes_by_score(df, group_cols),
        group_cols,
        [F.desc("score")],
        CLASS_COUNT_COLUMNS,
    )


def compute_ks_auc(roc_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the class sizes, the optimal `cutoff`, its `ks` and the `auc` for each group of ROC points.

    `ks` is the maximum of TPR - FPR, and `cutoff` is the highest score that attains it, or null if none
    beats chance; `two_sided_ks` uses the absolute difference. `lead` is the exact number of concordant
    pairs minus discordant pairs. The metrics are null unless both classes are present.
    """
    scaled_tpr = _decimal_product_sql("positives_through", "negatives_total")
    scaled_fpr = _decimal_product_sql("negatives_through", "positives_total")
    positives_above_minus_below = "2 * positives_through - positives - positives_total"
    gaps_df = roc_df.withColumn("gap", F.expr(f"{scaled_tpr} - {scaled_fpr}"))
    totals_df = gaps_df.groupBy(*group_cols).agg(
        *named_columns(
            n_positive="max(positives_total)",
            n_negative="max(negatives_total)",
            best="max(struct(gap, score))",
            widest="max(abs(gap))",
            lead=f"sum({_decimal_product_sql('negatives', positives_above_minus_below)})",
        )
    )
    n_pairs = F.expr(_decimal_product_sql("n_positive", "n_negative"))
    return totals_df.select(
        *group_cols,
        "n_positive",
        "n_negative",
        *named_columns(
            cutoff="IF(best.gap > 0, best.score, NULL)",
            ks=safe_divide("best.gap", n_pairs),
            two_sided_ks=safe_divide("widest", n_pairs),
            auc=safe_divide(n_pairs + F.col("lead"), n_pairs) / 2,
        ),
        "lead",
    )


def compute_ks_auc_small_groups(
    counts_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Apply `compute_ks_auc` to `count_classes_by_score` output. Only for groups known to have few distinct scores."""
    return compute_ks_auc(
        with_running_totals_by_window(
            counts_df, group_cols, [F.desc("score")], CLASS_COUNT_COLUMNS
        ),
        group_cols,
    )


def approx_ks_auc(
    df: DataFrame, group_cols: Sequence[str], n_quantiles: int = 2000
) -> DataFrame:
    """Approximate `compute_ks_auc` in one pass without a sort, for the groups with both classes.

    Each class is represented by evenly spaced quantiles from a sketch. The error in its CDF is then
    below 1 / `n_quantiles` everywhere, so the error in AUC and KS is below twice that.
    """
    midpoints_sql = f"array({', '.join(f'{(i + 0.5) / n_quantiles!r}D' for i in range(n_quantiles))})"
    class_quantiles_df = df.groupBy(*group_cols, LABEL).agg(
        *named_columns(
            size="count(*)",
            scores=f"percentile_approx(score, {midpoints_sql}, {5 * n_quantiles})",
        )
    )
    pivoted_df = class_quantiles_df.groupBy(*group_cols).agg(
        *named_columns(
            size_1=f"max(IF({LABEL} = 1, size, NULL))",
            size_0=f"max(IF({LABEL} = 0, size, NULL))",
            scores=f"array(min_by(scores, {LABEL}), max_by(scores, {LABEL}))",
        )
    )
    key_cols = [*group_cols, "size_1", "size_0"]
    quantile_scores_df = (
        pivoted_df.dropna(subset=["size_1", "size_0"])
        .selectExpr(*key_cols, f"posexplode(scores) AS ({LABEL}, scores)")
        .selectExpr(*key_cols, LABEL, "explode(scores) AS score")
    )
    return compute_ks_auc_small_groups(
        count_classes_by_score(quantile_scores_df, key_cols), key_cols
    ).selectExpr(
        *group_cols,
        "size_1 AS n_positive",
        "size_0 AS n_negative",
        "auc",
        "ks",
        "cutoff",
    )


def _decimal_product_sql(left: str, right: str) -> str:
    return f"CAST({left} AS DECIMAL(19, 0)) * CAST({right} AS DECIMAL(18, 0))"
