"""Diagnostics for the numeric features: predictive power, pairwise correlation and drift."""

import itertools

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardmill.functions.numbers import clip, safe_divide
from cardmill.functions.sql_text import literal, named_columns
from cardmill.ml.cohort import (
    LABEL,
    TRAINING_MONTHS,
    filter_cohort,
    has_label,
    in_months,
    read_training_cohort,
)
from cardmill.ml.curves import compute_roc_points, compute_ks_auc
from cardmill.ml.preprocessing import MissingValueImputer
from cardmill.ml.training import FILL_RULES
from cardmill.months import MonthSpec
from cardmill.operators.columns import to_finite_array, melt, name_at_index
from cardmill.operators.quantiles import describe_values
from cardmill.operators.skew import repartition_for_parallelism
from cardmill.sources.schemas import NUMERIC_INPUTS
from cardmill.sources.tables import read_table, create_local_df

DRIFT_BINS = 10
# Lower bound on a bin's share, so that empty bins do not make the PSI infinite.
MIN_BIN_SHARE = 0.0001


def feature_ranking(
    spark: SparkSession, data_dir: str, months: MonthSpec = TRAINING_MONTHS
) -> DataFrame:
    """Rank the imputed numeric features by their univariate predictive power.

    `strength` is the exact max(AUC, 1 - AUC), and `ks` is the two-sided Kolmogorov-Smirnov statistic.
    """
    cohort_df = read_training_cohort(spark, data_dir, months)
    imputed_df = (
        MissingValueImputer(FILL_RULES, fallback=0.0)
        .fit(cohort_df)
        .transform(cohort_df)
    )
    scores_df = melt(imputed_df, [LABEL], NUMERIC_INPUTS).withColumnRenamed(
        "value", "score"
    )
    metrics_df = compute_ks_auc(
        compute_roc_points(scores_df, ["place"]), ["place"]
    ).selectExpr("place", "abs(lead)", "auc", "greatest(auc, 1 - auc)", "two_sided_ks")
    metrics = dict.fromkeys(NUMERIC_INPUTS, (0, None, None, None))
    metrics |= {
        NUMERIC_INPUTS[index]: values for index, *values in metrics_df.collect()
    }
    ranked_features = sorted(
        metrics, key=lambda feature: (-metrics[feature][0], feature)
    )
    rows = [
        (feature, *metrics[feature][1:], rank)
        for rank, feature in enumerate(ranked_features, 1)
    ]
    return create_local_df(
        spark,
        rows,
        "feature string, auc double, strength double, ks double, feature_rank int",
    )


def feature_correlation(
    spark: SparkSession, data_dir: str, months: MonthSpec = TRAINING_MONTHS
) -> DataFrame:
    """Compute the Pearson correlation of each numeric feature pair, over training rows where both are present."""
    features = sorted(NUMERIC_INPUTS)
    inputs_df = repartition_for_parallelism(
        read_training_cohort(spark, data_dir, months).select(
            to_finite_array(features).alias("inputs")
        )
    )
    pairs_df = (
        inputs_df.selectExpr("inputs", "posexplode(inputs) AS (a, x)")
        .filter("x IS NOT NULL")
        .selectExpr("a", "x", "posexplode(inputs) AS (b, y)")
        .filter("a < b AND y IS NOT NULL")
    )
    # Merging partial aggregates introduces floating-point error, so detect constant columns by min and max.
    both_vary = F.expr("min(x) < max(x) AND min(y) < max(y)")
    pearson = safe_divide(F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y"))
    correlations_df = pairs_df.groupBy("a", "b").agg(
        F.count("*"), F.when(both_vary, clip(pearson, -1.0, 1.0))
    )
    stats_by_pair = {
        (features[a], features[b]): values
        for a, b, *values in correlations_df.collect()
    }
    rows = [
        (*pair, *stats_by_pair.get(pair, (0, None)))
        for pair in itertools.combinations(features, 2)
    ]
    return create_local_df(
        spark,
        rows,
        "feature_a string, feature_b string, n_rows bigint, correlation double",
    )


def feature_drift(
    spark: SparkSession, data_dir: str, base_months: MonthSpec = TRAINING_MONTHS
) -> DataFrame:
    """Measure the monthly drift of each numeric feature from its training distribution.

    `psi` is the population stability index over the training deciles, with an extra bin for missing values.
    """
    eligible_df = filter_cohort(read_table(spark, data_dir, "model_inputs"))
    is_base = in_months(base_months) & has_label()
    long_df = melt(
        eligible_df.withColumn("is_base", is_base),
        ["date_of_data", "is_base"],
        NUMERIC_INPUTS,
    )
    bin_index_sql = " + ".join(
        f"IF(edges[{edge}] < value, 1, 0)" for edge in range(DRIFT_BINS - 1)
    )
    binned_df = (
        long_df.withColumn(
            "edges",
            F.expr(f"{_build_decile_edges_sql(eligible_df.filter(is_base))}[place]"),
        )
        .groupBy(
            "place",
            "date_of_data",
            *named_columns(bin=f"IF(value IS NULL, {DRIFT_BINS}, {bin_index_sql})"),
        )
        .agg(*named_columns(n="count(*)", n_base="count_if(is_base)"))
    )
    # Every bin contributes to the PSI, including bins that are empty in a given month.
    all_bins_df = (
        binned_df.selectExpr("*", f"explode(sequence(0, {DRIFT_BINS})) AS any_bin")
        .groupBy("place", "date_of_data", "any_bin")
        .agg(
            *named_columns(
                n="sum(IF(bin = any_bin, n, 0))",
                n_base="sum(IF(bin = any_bin, n_base, 0))",
            )
        )
    )
    month_window = Window.partitionBy("place", "date_of_data")
    feature_window = Window.partitionBy("place")
    base_bin_count = F.sum("n_base").over(Window.partitionBy("place", "any_bin"))
    shares_df = all_bins_df.repartition("place").withColumns(
        {
            "actual": clip(
                safe_divide("n", F.sum("n").over(month_window)), MIN_BIN_SHARE, 1.0
            ),
            "base": clip(
                safe_divide(base_bin_count, F.sum("n_base").over(feature_window)),
                MIN_BIN_SHARE,
                1.0,
            ),
        }
    )
    report_df = shares_df.groupBy("place", "date_of_data").agg(
        *named_columns(
            n_rows="sum(n)",
            missing_share=f"sum(IF(any_bin = {DRIFT_BINS}, n, 0)) / sum(n)",
            psi="sum((actual - base) * ln(actual / base))",
        )
    )
    return report_df.select(
        name_at_index(NUMERIC_INPUTS).alias("feature"), *report_df.columns[1:]
    )


def _build_decile_edges_sql(base_df: DataFrame) -> str:
    """Build a nested SQL array of each feature's decile edges, which are null for a feature with no values."""
    probabilities = {
        f"edge_{decile}": decile / DRIFT_BINS for decile in range(1, DRIFT_BINS)
    }
    deciles_df = describe_values(
        melt(base_df, [], NUMERIC_INPUTS),
        probabilities,
        base_df.count(),
        interpolate=False,
    )
    edges_by_index = {index: edges for index, *edges in deciles_df.collect()}
    feature_edges = (
        edges_by_index.get(index, [None] * len(probabilities))
        for index in range(len(NUMERIC_INPUTS))
    )
    return (
        "array("
        + ", ".join(
            f"array({', '.join(map(literal, edges))})" for edges in feature_edges
        )
        + ")"
    )
