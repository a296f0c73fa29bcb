"""Check metrics, calibration and confidence intervals against hand-computed cases and brute-force references."""

import numpy as np
import pytest

from cardmill.ml.curves import CLASS_COUNT_COLUMNS, compute_ks_auc
from cardmill.ml.isotonic import fit_isotonic_calibration
from cardmill.plans.scores.calibration import calibrate_scores, expected_take_up
from cardmill.plans.scores.evaluation import auc_interval
from cardmill.sources.tables import create_local_df
from cardmill.sources.versions import load_snapshot
from tests.compare import assert_same_rows, pairwise_auc, to_sorted_tuples, run_sql
from tests.samples import write_tables


@pytest.fixture
def four_rows(spark):
    rows = [
        (1, 0.9, 2.0),
        (0, 0.7, 1.0),
        (1, 0.6, None),
        (0, 0.2, 3.0),
        (None, 0.8, 1.0),
    ]
    return create_local_df(spark, rows, "is_increase int, p double, w double")


def test_ks_auc_does_not_overflow_on_trillions_of_rows(spark):
    n = 10**12
    columns = ", ".join(
        f"{name}{suffix} long"
        for suffix in ("", "_through", "_total")
        for name in CLASS_COUNT_COLUMNS
    )
    points = [
        (0.9, 3 * n, n, 3 * n, n, 4 * n, 4 * n),
        (0.1, n, 3 * n, 4 * n, 4 * n, 4 * n, 4 * n),
    ]
    row = compute_ks_auc(
        create_local_df(spark, points, f"score double, {columns}"), []
    ).first()
    assert (row.auc, row.ks, row.cutoff) == (0.75, 0.5, 0.9)


def reference_isotonic_rates(counts, positives):
    """Compute isotonic regression by the max-min formula: the max over starts of the min mean over ends."""
    indices = range(len(counts))
    rates = np.array(
        [
            [
                positives[a : b + 1].sum() / max(counts[a : b + 1].sum(), 1)
                for b in indices
            ]
            for a in indices
        ]
    )
    return [rates[: i + 1, i:].min(axis=1).max() for i in indices]


def assert_isotonic(mapping):
    for _, group in mapping.toPandas().sort_values("score").groupby("model_name"):
        expected = reference_isotonic_rates(
            group.n_rows.to_numpy(), group.n_positive.to_numpy()
        )
        assert group.calibrated_score.tolist() == pytest.approx(expected)


def test_isotonic_fit_pools_across_partitions(strained_spark):
    rng = np.random.default_rng(5)
    trends = {
        "rising": lambda score: score,
        "falling": lambda score: 1 - score,
        "flat": lambda score: 0.5,
    }
    rows = [
        (name, score, int(rng.random() < trend(score)))
        for name, trend in trends.items()
        for score in rng.integers(0, 150, 600) / 150
    ]
    scores = create_local_df(
        strained_spark, rows, "model_name string, score double, is_increase int"
    )
    assert_isotonic(fit_isotonic_calibration(scores, ["model_name"]))


def test_saves_calibration_for_every_score(spark, messy_dir, empty_dir, tmp_path):
    calibrate_scores(spark, messy_dir, str(tmp_path))
    mapping = load_snapshot(spark, str(tmp_path))
    counts_sql = "SELECT model_name, score, count(*) AS n_rows, sum(is_increase)::BIGINT AS n_positive"
    expected = run_sql(counts_sql + " FROM ${labelled_scores} GROUP BY ALL", messy_dir)
    assert_same_rows(mapping.drop("calibrated_score"), expected)
    assert_isotonic(mapping)
    assert calibrate_scores(spark, empty_dir).isEmpty()


def test_saved_calibration_applies_to_new_scores_as_step_function(spark, tmp_path):
    past_rows = [
        {"score": score, "is_increase": label}
        for score, label in [(0.2, 0), (0.4, 1), (0.6, 0), (0.8, 1)]
    ]
    calibrate_scores(
        spark,
        write_tables(tmp_path / "past", score_history=past_rows),
        str(tmp_path / "mapping"),
    )
    expected = [(-3.0, 0), (0.39999, 0), (0.4, 0.5), (0.7, 0.5), (0.8, 1), (7.0, 1)]
    new_rows = [
        {"customer_id": customer, "score": score}
        for customer, (score, _) in enumerate(expected)
    ]
    data_dir = write_tables(
        tmp_path / "new",
        score_history=[*new_rows, {"model_name": "unknown", "score": 9.0}],
    )
    actual = expected_take_up(spark, data_dir, str(tmp_path / "mapping"))
    assert to_sorted_tuples(actual, "score", "calibrated_score") == [
        *expected,
        (9.0, None),
    ]


def test_known_scores_map_to_their_fitted_rates(strained_spark, tiny_dir):
    rates = {
        row[:2]: row.calibrated_score
        for row in calibrate_scores(strained_spark, tiny_dir).collect()
    }
    actual = to_sorted_tuples(
        expected_take_up(strained_spark, tiny_dir),
        "model_name",
        "score",
        "calibrated_score",
    )
    assert len(actual) == run_sql("FROM ${score_table_upsert}", tiny_dir).num_rows
    known = [row for row in actual if row[:2] in rates]
    assert known and [rate for *_, rate in known] == [rates[row[:2]] for row in known]


def test_auc_interval_approximates_cluster_bootstrap(spark, tmp_path):
    rng = np.random.default_rng(11)
    # Rows are correlated within each customer, and one customer accounts for a third of all rows.
    customers = np.repeat(np.arange(150), [300] + [4] * 149)
    labels = (rng.random(len(customers)) < rng.beta(0.4, 0.4, 150)[customers]).astype(
        int
    )
    scores = (
        labels * 0.3
        + rng.random(150)[customers] * 0.5
        + rng.random(len(customers)) * 0.2
    )
    rows = [
        {"customer_id": c, "is_increase": y, "score": s}
        for c, y, s in zip(customers, labels, scores, strict=True)
    ]
    data_dir = write_tables(tmp_path, score_history=rows)

    resamples = rng.multinomial(150, np.full(150, 1 / 150), 2000)
    expected = np.quantile(
        [pairwise_auc(labels, scores, counts[customers]) for counts in resamples],
        [0.025, 0.975],
    )
    (actual,) = auc_interval(spark, data_dir).collect()
    assert (actual.n_customers, actual.auc) == (
        150,
        pytest.approx(pairwise_auc(labels, scores)),
    )
    assert [actual.auc_low, actual.auc_high] == pytest.approx(
        expected, abs=np.ptp(expected) / 5
    )
    assert auc_interval(spark, data_dir).collect() == [actual]


def test_auc_interval_approximates_cluster_bootstrap_with_many_customers_and_ties(
    strained_spark, tmp_path
):
    rng = np.random.default_rng(12)
    n_customers = 20_000
    customers = np.repeat(np.arange(n_customers), 2)
    labels = rng.integers(2, size=n_customers)[customers]
    scores = np.clip(
        labels * 0.2
        + rng.random(n_customers)[customers]
        + rng.random(len(labels)) / 10,
        0.4,
        2,
    )
    rows = [
        {"customer_id": c, "is_increase": y, "score": s}
        for c, y, s in zip(customers, labels, scores, strict=True)
    ]

    def weighted_auc(weights):
        positives, negatives = (
            np.bincount(score_ranks, weights * (labels == label)) for label in (1, 0)
        )
        return (
            positives
            @ (negatives.cumsum() - negatives / 2)
            / positives.sum()
            / negatives.sum()
        )

    score_ranks = np.unique(scores, return_inverse=True)[1]
    resamples = (
        np.bincount(rng.integers(n_customers, size=n_customers), minlength=n_customers)
        for _ in range(1000)
    )
    expected = np.quantile(
        [weighted_auc(counts[customers]) for counts in resamples], [0.025, 0.975]
    )
    (actual,) = auc_interval(
        strained_spark, write_tables(tmp_path, score_history=rows)
    ).collect()
    assert (actual.n_customers, actual.auc) == (
        n_customers,
        pytest.approx(weighted_auc(1)),
    )
    assert [actual.auc_low, actual.auc_high] == pytest.approx(
        expected, abs=np.ptp(expected) / 6
    )


def test_auc_interval_only_includes_models_with_both_classes(strained_spark, messy_dir):
    actual = auc_interval(strained_spark, messy_dir).collect()
    expected = run_sql("FROM ${model_cutoffs}", messy_dir)["model_name"].to_pylist()
    assert sorted(row.model_name for row in actual) == sorted(expected)
    assert all(0 <= row.auc_low <= row.auc_high <= 1 for row in actual)
