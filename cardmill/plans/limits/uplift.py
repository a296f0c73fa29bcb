"""Estimate the spend uplift from a limit increase and validate the estimates against a randomised trial."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmill.functions.measures import available_credit_ratio
from cardmill.functions.sql_text import named_columns
from cardmill.ml.cohort import ROW_KEY, is_eligible
from cardmill.ml.preprocessing import (
    MissingValueImputer,
    Standardizer,
    get_fitted_params,
)
from cardmill.ml.training import BOOSTED_TREES, tree_steps
from cardmill.ml.uplift import fit_treatment_effect
from cardmill.operators.dedup import latest_per_key
from cardmill.operators.filters import drop_missing
from cardmill.operators.joins import join_as_of
from cardmill.operators.limit_stats import filter_limit_increases
from cardmill.operators.ranking import with_rank
from cardmill.operators.trailing import HISTORY_MONTHS
from cardmill.plans.features.modeling import (
    assemble_model_inputs,
    get_attribute_months,
    compute_feature_tables,
)
from cardmill.plans.features.publishing import FEATURE_KEY
from cardmill.sources.scans import scan_period
from cardmill.sources.tables import read_table, read_tables
from cardmill.workspace import materialize

QUARTER_SPEND = "sum_amt_per_month_m1_m3"
EARLIER_QUARTER_SPEND = "sum_amt_per_month_m4_m6"
# Used alongside the propensity model's features, since an increase matters most to customers near their limit.
UNUSED_SHARE_COLUMN = "unused_credit_share"
# Months until the end of the outcome window: one treatment month plus the following quarter.
FOLLOW_UP_MONTHS = 4
# Fraction of typical quarterly spend added before the log transform, so that it is defined for zero spend.
OFFSET_SHARE = 0.25
TRIAL_ARMS = ("increase", "control")


def limit_increase_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each customer's incremental spend in the quarter after a limit increase.

    Trains on customer-months with complete follow-up. The treatment is an increase in the next month, and the
    outcome is spend in the three months after that. Rows with an increase in the outcome quarter are excluded.
    The effect is fitted on log spend, which compresses the long tail without clipping, then converted to an amount.

    Each customer is scored on their latest month. `extra_spend` is the estimate and `uplift_rank` ranks customers
    by it. The training data is observational; `uplift_in_trial` validates the estimates against a randomised trial.
    """
    history_df = materialize(_build_point_in_time_inputs(spark, data_dir))
    history_df = history_df.withColumn(
        "recent_spend", F.coalesce(QUARTER_SPEND, F.lit(0.0))
    )
    stages = [
        *tree_steps(),
        MissingValueImputer({UNUSED_SHARE_COLUMN: "mean"}),
        Standardizer([UNUSED_SHARE_COLUMN]),
    ]
    preprocessor = replace(
        BOOSTED_TREES, steps=lambda: stages, inputs=None
    ).fit_preparation(history_df)
    offset = OFFSET_SHARE * (
        get_fitted_params(preprocessor)[QUARTER_SPEND]["center"] or 1.0
    )
    baseline_spend = (
        F.col("recent_spend") + F.coalesce(EARLIER_QUARTER_SPEND, "recent_spend")
    ) / 2 + offset
    history_df = history_df.withColumn("level", baseline_spend)

    outcomes_df = _add_treatment_and_outcome(
        history_df, read_table(spark, data_dir, "limit_changes")
    )
    growth = (F.col("later_spend") + offset) / F.col("level")
    preprocessed_df = preprocessor.transform(outcomes_df)
    train_df = materialize(
        preprocessed_df.select(
            *ROW_KEY, "features", "treated", "level", F.log(growth).alias("outcome")
        )
    )
    model = fit_treatment_effect(train_df)
    (control_growth,) = (
        train_df.filter("treated = 0")
        .selectExpr("sum(level * exp(outcome)) / sum(level)")
        .first()
    )

    latest_df = latest_per_key(history_df, ["customer_id"], [F.desc("month")])
    estimates_df = model.transform(preprocessor.transform(latest_df)).select(
        *ROW_KEY,
        *named_columns(is_eligible=F.coalesce(is_eligible(), F.lit(False))),
        "recent_spend",
        *named_columns(extra_spend=F.col("level") * control_growth * F.expm1("effect")),
    )
    return with_rank(
        materialize(estimates_df),
        [],
        [F.desc("extra_spend"), "customer_id"],
        "uplift_rank",
    )


def uplift_in_trial(spark: SparkSession, data_dir: str, n_bands: int = 4) -> DataFrame:
    """Validate the `limit_increase_uplift` estimates against the randomised trial in `limit_trial`.

    Trial customers with an observed outcome are split into equal-sized bands by estimate, with band 1 the highest.
    Each band, plus an overall row with a null band, reports `estimated_effect`, `measured_effect` (the difference
    in mean spend between the two arms) and the latter's `standard_error`.
    """
    trial_df = read_table(spark, data_dir, "limit_trial")
    return compare_with_trial(limit_increase_uplift(spark, data_dir), trial_df, n_bands)


def compare_with_trial(
    estimates_df: DataFrame, trial_df: DataFrame, n_bands: int
) -> DataFrame:
    """Build the `uplift_in_trial` report for any DataFrame with `customer_id` and `extra_spend` columns."""
    observed_df = (
        drop_missing(trial_df, "spend_after")
        .withColumn("arm", F.lower(F.trim("arm")))
        .distinct()
    )
    enrolled_df = observed_df.filter(F.col("arm").isin(*TRIAL_ARMS))
    joined_df = materialize(
        enrolled_df.join(
            estimates_df.select("customer_id", "extra_spend"), "customer_id"
        )
    )
    ranked_df = with_rank(
        joined_df, [], [F.desc("extra_spend"), "customer_id"], "place"
    )
    banded_df = ranked_df.withColumn(
        "band",
        F.expr(f"int((place - 1) * {n_bands} div {max(joined_df.count(), 1)}) + 1"),
    )
    treated_spend, control_spend = (
        F.when(F.col("arm") == arm, F.col("spend_after").cast("double"))
        for arm in TRIAL_ARMS
    )

    def variance_of_mean(spend: Column) -> Column:
        return F.try_divide(F.var_samp(spend), F.count(spend))

    return banded_df.rollup("band").agg(
        *named_columns(
            n_increase=F.count(treated_spend),
            n_control=F.count(control_spend),
            estimated_effect=F.avg("extra_spend"),
            measured_effect=F.avg(treated_spend) - F.avg(control_spend),
            standard_error=F.sqrt(
                variance_of_mean(treated_spend) + variance_of_mean(control_spend)
            ),
        )
    )


def _build_point_in_time_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model inputs plus `UNUSED_SHARE_COLUMN`, taking limits from the snapshots and the change log.

    The current cards table would leak future data: a card is excluded from every month before its last change.
    """
    attributes_df, snapshots_df, limit_changes_df = read_tables(
        spark, data_dir, "customer_attributes", "card_snapshots", "limit_changes"
    )
    months = get_attribute_months(attributes_df)
    history_months = months.widened(before=HISTORY_MONTHS)
    credit_aggs = named_columns(
        limit_cr="max(limit_cr)",
        unused=F.avg(available_credit_ratio("available_cr_limit", "limit_cr")),
    )
    limits_df = (
        scan_period(snapshots_df, "period_no", history_months)
        .groupBy(*FEATURE_KEY)
        .agg(*credit_aggs)
    )
    increases_df = (
        filter_limit_increases(limit_changes_df)
        .groupBy(*FEATURE_KEY)
        .agg(*named_columns(last_incre_limit_date="max(input_date)"))
    )
    feature_tables = compute_feature_tables(
        spark, data_dir, history_months, ["spending", "payment", "digital"]
    )
    feature_tables["account"] = join_as_of(
        limits_df, increases_df, ["customer_id"], "month"
    )
    inputs_df = assemble_model_inputs(
        scan_period(attributes_df, "date_of_data", months), feature_tables
    )
    unused_share_df = limits_df.select(
        *FEATURE_KEY, F.col("unused").alias(UNUSED_SHARE_COLUMN)
    )
    return scan_period(inputs_df, "date_of_data").join(
        unused_share_df, list(FEATURE_KEY), "left"
    )


def _add_treatment_and_outcome(
    history_df: DataFrame, limit_changes_df: DataFrame
) -> DataFrame:
    """Add `treated` and `later_spend`, dropping rows with no follow-up or with an increase in the outcome quarter."""
    join_keys = list(FEATURE_KEY)
    outcomes_df = history_df.selectExpr(
        "customer_id",
        f"month - {FOLLOW_UP_MONTHS} AS month",
        "recent_spend AS later_spend",
    )
    leads_df = filter_limit_increases(limit_changes_df).withColumn(
        "ahead", F.explode(F.sequence(F.lit(1), F.lit(FOLLOW_UP_MONTHS)))
    )
    max_lead_df = leads_df.groupBy(
        "customer_id", *named_columns(month="month - ahead")
    ).agg(*named_columns(treated="max(ahead)"))
    return (
        history_df.join(outcomes_df, join_keys)
        .join(max_lead_df, join_keys, "left")
        .fillna({"treated": 0})
        .filter("treated <= 1")
    )
