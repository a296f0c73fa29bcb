"""Tests for model training, selection and scoring: holdout accuracy, persistence and data leakage."""

import json

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark import SparkContext
from pyspark.ml import PipelineModel

from cardmill.errors import DataCheckError
from cardmill.ml import training
from cardmill.ml.cohort import ROW_KEY
from cardmill.ml.training import BOOSTED_TREES, MODEL_INPUTS, Family, predict_score
from cardmill.plans.models import promotion
from cardmill.plans.models.validation import feature_importance, out_of_time_backtest
from cardmill.plans.steps import scores as steps
from cardmill.plans.steps.inputs import training_rows
from cardmill.sources.versions import (
    get_latest_version,
    load_model,
    load_metadata,
    save_model,
)
from tests.compare import assert_same_rows, pairwise_auc, run_sql
from tests.faults import stops_at
from tests.samples import generate_messy_tables, write_tables

SMALL_MODEL_PARAMS = {"n_trees": 4, "max_depth": 3}


@pytest.fixture(scope="module")
def best_single_input(small_dir):
    """Return the best single-feature AUC, the baseline a useful model must reach."""
    return run_sql("SELECT max(strength) FROM ${feature_ranking}", small_dir)[0][
        0
    ].as_py()


def test_fit_is_reproducible_after_save_and_load(spark, messy_dir, tmp_path):
    cohort = training_rows(spark, messy_dir)
    save_model(spark, BOOSTED_TREES.fit(cohort, SMALL_MODEL_PARAMS), str(tmp_path))
    models = load_model(spark, str(tmp_path)), BOOSTED_TREES.fit(
        cohort.repartition(5), SMALL_MODEL_PARAMS
    )
    assert_same_rows(*(predict_score(model, cohort, ROW_KEY) for model in models))


def test_multi_partition_fit_is_independent_of_parallelism(spark, monkeypatch):
    exprs = (
        f"hash(id, {i}) / 2e9 AS {name}" for i, name in enumerate(MODEL_INPUTS[:-1])
    )
    df = spark.range(32_000).selectExpr(
        "id AS customer_id", "'202401' AS date_of_data", "4 AS education", *exprs
    )
    cohort = df.selectExpr(
        "*", "int(limit_cr + hash(customer_id) / 2e9 > 0) AS is_increase"
    )
    family = Family(
        "plain", training.linear_steps, training.boosted_trees, MODEL_INPUTS
    )
    scores = []
    for parallelism in (2, 4):
        monkeypatch.setattr(SparkContext, "defaultParallelism", parallelism)
        scores.append(
            predict_score(family.fit(cohort, SMALL_MODEL_PARAMS), cohort, ROW_KEY)
        )
    assert_same_rows(*scores)


@pytest.fixture(scope="module")
def planted_dir(tmp_path_factory):
    """Write synthetic rows whose label depends on two features. Twenty others are noise and the rest are constant."""
    rng, rows = np.random.default_rng(8), []
    for customer_id in range(1500):
        features = {
            name: rng.normal() for name in (*MODEL_INPUTS[:21], "total_current_point")
        }
        margin = (
            2 * features["limit_cr"] - features["total_current_point"] + rng.normal()
        )
        month = f"2024{customer_id % 10 + 1:02d}"
        rows.append(
            {
                "customer_id": customer_id,
                "date_of_data": month,
                "is_increase": margin > 0,
                **features,
            }
        )
    return write_tables(tmp_path_factory.mktemp("planted"), model_inputs=rows)


def test_better_challenger_is_promoted_once_and_crash_leaves_valid_model(
    spark, planted_dir, tmp_path
):
    def run_promotion(**month_options):
        options = {
            "model_dir": str(tmp_path),
            "trees": SMALL_MODEL_PARAMS,
            **month_options,
        }
        return promotion.model_promotion(spark, planted_dir, **options).toPandas()

    with stops_at(promotion, "save_model", call=3):
        run_promotion(champion_months="202401")
    champion_path = get_latest_version(spark, str(tmp_path))
    assert load_metadata(spark, str(tmp_path))["months"] == ["202401"]

    accepted = run_promotion()
    aucs = [
        pairwise_auc(accepted.is_increase, scores)
        for scores in (accepted.champion_score, accepted.challenger_score)
    ]
    assert (
        len(accepted) == 300
        and accepted.promoted.all()
        and accepted.live_score.equals(accepted.challenger_score)
    )
    metadata = load_metadata(spark, str(tmp_path))
    live_path = get_latest_version(spark, str(tmp_path))
    assert [metadata["champion_auc"], metadata["challenger_auc"]] == pytest.approx(
        aucs
    ) and aucs[1] > aucs[0]
    assert live_path != champion_path and PipelineModel.load(champion_path)

    rejected = run_promotion(challenger_months="202402")
    assert not rejected.promoted.any() and rejected.live_score.equals(
        rejected.champion_score
    )
    assert (
        run_promotion().promoted.all()
        and get_latest_version(spark, str(tmp_path)) == live_path
    )
    with pytest.raises(DataCheckError, match="202408"):
        run_promotion(challenger_months="202401", test_months="202408")


def test_permutation_and_gain_importance_rank_informative_features_first(
    spark, planted_dir
):
    permuted = (
        feature_importance(spark, planted_dir, trees=SMALL_MODEL_PARAMS)
        .orderBy("feature_rank")
        .collect()
    )
    assert [row.feature for row in permuted[:2]] == ["limit_cr", "total_current_point"]
    assert (permuted[0].n_rows, len(permuted)) == (300, 26)
    assert permuted[0].base_auc > 0.9 > 0.75 > permuted[0].shuffled_auc
    assert {
        row.auc_drop
        for row in permuted
        if row.feature.startswith(("days_from", "education"))
    } == {0}
    gain_df = steps.split_importances(spark, planted_dir, SMALL_MODEL_PARAMS).orderBy(
        "importance", ascending=False
    )
    assert [row.feature for row in gain_df.take(2)] == [
        "limit_cr",
        "total_current_point",
    ]


def test_default_feature_importance_model_meets_baseline_auc(
    spark, small_dir, best_single_input
):
    result = feature_importance(spark, small_dir).orderBy("feature_rank").toPandas()
    assert (
        result.feature_rank.tolist() == list(range(1, 27))
        and result.auc_drop.is_monotonic_decreasing
    )
    assert result.base_auc.min() > best_single_input - 0.02 and result.auc_drop[0] > 0
    assert result.auc_drop[result.feature.str.contains("wellness")].tolist() == [0]
