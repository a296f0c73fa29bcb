"""Tests for limit increase uplift estimates, using synthetic portfolios with a known treatment effect."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector

from cardmill.errors import DataCheckError
from cardmill.ml.uplift import fit_treatment_effect
from cardmill.plans.limits.uplift import compare_with_trial, limit_increase_uplift
from cardmill.sources.tables import create_local_df
from tests.compare import assert_same_rows, pairwise_auc, to_sorted_tuples
from tests.samples import make_df, write_tables


def test_recovers_treatment_effect_on_holdout_despite_confounding(spark):
    rng, n_rows = np.random.default_rng(6), 12_000
    covariates = rng.normal(size=(n_rows, 3))
    # The first covariate is a confounder that raises both outcome and propensity; only the second modifies the effect.
    treated = (rng.random(n_rows) < 1 / (1 + np.exp(1 - covariates[:, 0]))).astype(int)
    true_effect = 1 + covariates[:, 1]
    outcome = 2 * covariates[:, 0] + treated * true_effect + rng.normal(size=n_rows) / 2
    assert outcome[treated == 1].mean() - outcome[treated == 0].mean() > 2

    columns = (
        range(n_rows),
        ["202401"] * n_rows,
        covariates.tolist(),
        treated,
        outcome,
        true_effect,
    )
    schema = "customer_id long, date_of_data string, traits array<double>, treated int, outcome double, truth double"
    df = create_local_df(spark, zip(*columns, strict=True), schema).withColumn(
        "features", array_to_vector("traits")
    )
    model = fit_treatment_effect(df.where("customer_id >= 2000"))
    estimates = (
        model.transform(df.where("customer_id < 2000"))
        .select("effect", "truth")
        .toPandas()
    )
    assert estimates.effect.mean() == pytest.approx(estimates.truth.mean(), abs=0.15)
    assert estimates.effect.corr(estimates.truth) > 0.95


def test_customers_who_respond_to_increases_rank_first(spark, tmp_path):
    rng = np.random.default_rng(9)
    attributes = []
    transactions = []
    limit_changes = []
    for customer_id in range(600):
        is_responder = customer_id % 2
        increase_month = rng.integers(2, 14)
        keys = {"customer_id": customer_id, "card_no": customer_id}
        if increase_month <= 9:
            limit_changes.append(
                {
                    **keys,
                    "input_date": f"2024{increase_month:02d}15",
                    "limit_amount_to": 5000,
                }
            )
        for month in range(1, 13):
            amount = (
                1000
                + rng.integers(-100, 100)
                + 500 * is_responder * (month > increase_month and increase_month <= 9)
            )
            transactions.append(
                {**keys, "sales_date": f"2024{month:02d}20", "amount": amount}
            )
            if month >= 3:
                attributes.append(
                    {
                        **keys,
                        "date_of_data": f"2024{month:02d}",
                        "total_current_point": is_responder,
                    }
                )
    data_dir = write_tables(
        tmp_path,
        customer_attributes=attributes,
        card_transactions=transactions,
        limit_changes=limit_changes,
    )

    estimates = (
        limit_increase_uplift(spark, data_dir).toPandas().sort_values("uplift_rank")
    )
    assert estimates.uplift_rank.tolist() == list(range(1, 601))
    assert estimates.extra_spend.is_monotonic_decreasing
    assert pairwise_auc(estimates.customer_id % 2, estimates.extra_spend) > 0.9
    assert estimates.extra_spend.mean() == pytest.approx(3 * 500 / 2, rel=0.35)


def write_long_tailed_portfolio(data_dir, lift):
    """Write log-normal spend data where big spenders get more increases. Return its path and the true mean effect."""
    rng, n_customers = np.random.default_rng(4), 4000
    tables, true_effect = defaultdict(list), 0
    for customer_id in range(n_customers):
        base_spend = rng.lognormal(7, 1)
        keys = {"customer_id": customer_id, "card_no": customer_id}
        increase_month = (
            rng.integers(2, 13)
            if rng.random() < (0.9 if base_spend > 1000 else 0.5)
            else 99
        )
        increase_date = f"2024{increase_month:02d}15" if increase_month < 99 else "0"
        tables["cards"].append({**keys, "last_incre_limit_date": increase_date})
        tables["limit_changes"].append(
            {**keys, "input_date": increase_date, "limit_amount_to": 9000}
        )
        for month in range(1, 13):
            period = f"2024{month:02d}"
            amount = (
                base_spend
                * rng.lognormal(0, 0.4)
                * (1 + lift * (month > increase_month))
            )
            tables["card_transactions"].append(
                {**keys, "sales_date": f"{period}20", "amount": round(amount, 2)}
            )
            limit = 9000 if month >= increase_month else 5000
            tables["card_snapshots"].append(
                {**keys, "period_no": period, "limit_cr": limit}
            )
            tables["customer_attributes"] += [{**keys, "date_of_data": period}] * (
                month >= 3
            )
            true_effect += lift * amount * (month >= 10) / n_customers
    return write_tables(data_dir, **tables), true_effect


def test_recovers_known_effect_in_currency_units_regardless_of_current_cards_table(
    spark, tmp_path
):
    data_dir, true_effect = write_long_tailed_portfolio(tmp_path, lift=0.3)
    estimates = limit_increase_uplift(spark, data_dir).drop("uplift_rank").toArrow()
    assert np.mean(estimates["extra_spend"]) == pytest.approx(true_effect, rel=0.15)
    assert_same_rows(
        limit_increase_uplift(spark, write_tables(tmp_path, cards=[])).drop(
            "uplift_rank"
        ),
        estimates,
    )


def test_uplift_is_near_zero_without_true_effect(spark, tmp_path):
    estimates = limit_increase_uplift(
        spark, write_long_tailed_portfolio(tmp_path, lift=0)[0]
    ).toPandas()
    assert abs(estimates.extra_spend.mean()) < 0.03 * estimates.recent_spend.mean()


def test_trial_comparison_reports_observed_uplift_per_band(spark):
    estimates_df = spark.range(11).selectExpr(
        "id AS customer_id", "100D - id AS extra_spend"
    )
    outcomes = [("increase", 30), ("Increase", 50), ("control ", 10), ("control", 10)]
    outcomes += [("increase", 5), ("control", 5)] * 2 + [
        ("", 1),
        (None, 1),
        ("control", None),
        ("control", 1),
    ]
    rows = [
        {"customer_id": i, "arm": arm, "spend_after": spend}
        for i, (arm, spend) in enumerate(outcomes)
    ]
    overall, *bands = to_sorted_tuples(
        compare_with_trial(
            estimates_df, make_df(spark, "limit_trial", *rows, rows[0]), n_bands=2
        )
    )
    assert bands == [(1, 2, 2, 98.5, 30, 10), (2, 2, 2, 94.5, 0, 0)]
    assert overall[:5] == (None, 4, 4, 96.5, 15)


def test_uplift_raises_without_treated_customers(spark, tmp_path):
    attributes = [{"date_of_data": f"2024{month:02d}"} for month in range(1, 13)]
    with pytest.raises(DataCheckError, match="treated and untreated"):
        limit_increase_uplift(
            spark, write_tables(tmp_path, customer_attributes=attributes)
        )
