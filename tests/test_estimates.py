"""Check that sketch-based estimates and clustering stay within their stated error of brute-force results."""

import numpy as np
import pytest

from cardmill.months import to_index
from cardmill.plans.inputs.preprocessing import approx_outlier_bounds
from cardmill.plans.portfolio.customers import spend_clusters
from cardmill.plans.portfolio.estimates import (
    AMOUNT_QUANTILES,
    approx_active_customers,
    approx_amount_profile,
)
from cardmill.plans.scores.evaluation import approx_auc_ks
from tests.compare import run_sql
from tests.samples import write_tables


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write synthetic tables with enough distinct values per group to force the sketches to compress."""
    rng, n_rows = np.random.default_rng(3), 60_000
    amounts = rng.lognormal(6, 2, n_rows).round(2)
    labels = rng.integers(0, 2, n_rows)
    days = rng.choice([20240105, 20240205, 20240405, 20240905], n_rows)
    return write_tables(
        tmp_path_factory.mktemp("crowded"),
        card_transactions=[
            {
                "customer_id": i // 2,
                "ref_no": i,
                "sales_date": days[i],
                "amount": amounts[i],
            }
            for i in range(n_rows)
        ],
        model_inputs=[
            {"customer_id": i, "is_increase": 1, "limit_cr": amounts[i]}
            for i in range(n_rows)
        ],
        score_history=[
            {"is_increase": label, "score": 0.5 + 1e-9 * (label + rng.normal())}
            for label in labels
        ],
    )


@pytest.fixture(params=["messy_dir", "crowded_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_rank_within(values, estimate, quantile, rank_error):
    assert (values < estimate).sum() <= (quantile + rank_error) * len(values) + 1
    assert (values <= estimate).sum() >= (quantile - rank_error) * len(values) - 1


def test_approx_outlier_bounds(spark, data_dir):
    feature_values = run_sql(
        "FROM ${filled_training_values} WHERE filled IS NOT NULL", data_dir
    ).to_pandas()
    actual = approx_outlier_bounds(spark, data_dir).collect()
    assert len(actual) == 25
    for row in actual:
        values = feature_values.filled[feature_values.feature == row.feature]
        assert row.n_values == len(values)
        if values.empty:
            assert row[2:] == (None,) * 4
            continue
        assert_rank_within(values, row.q1, 0.25, 0.001)
        assert_rank_within(values, row.q3, 0.75, 0.001)
        assert row.upper_bound == pytest.approx(row.q3 + 1.5 * (row.q3 - row.q1))


def test_approx_amount_profile(spark, data_dir):
    rollup_sql = "SELECT *, unnest([date_of_data, 'all']) AS period, amount::DOUBLE AS x FROM ${purchases}"
    groups = dict(
        list(
            run_sql(rollup_sql, data_dir)
            .to_pandas()
            .groupby(["merchant_group", "period"])
            .x
        )
    )
    actual = approx_amount_profile(spark, data_dir).collect()
    assert sorted(row[:2] for row in actual) == sorted(groups)
    for row in actual:
        values = groups[row[:2]]
        assert row[2:6] == pytest.approx(
            (len(values), values.min(), values.max(), values.mean())
        )
        for name, quantile in AMOUNT_QUANTILES.items():
            assert_rank_within(values, row[name], quantile, 0.005)


def test_approx_active_customers(spark, data_dir):
    purchases = run_sql(
        "FROM ${purchases} WHERE customer_id IS NOT NULL", data_dir
    ).to_pandas()
    actual = approx_active_customers(spark, data_dir).collect()
    purchase_counts = (
        purchases.groupby(["merchant_group", "date_of_data"]).size().to_dict()
    )
    assert {row[:2]: row.n_purchases for row in actual} == purchase_counts
    for row in actual:
        group = purchases[purchases.merchant_group == row.merchant_group]
        months_ago = to_index(row.date_of_data) - group.date_of_data.map(to_index)
        expected = [
            group.customer_id[months_ago.between(0, n_months - 1)].nunique()
            for n_months in (1, 3, 6)
        ]
        assert list(row[3:]) == pytest.approx(expected, rel=0.03)


def test_approx_auc_ks(spark, data_dir):
    curves = run_sql(
        "FROM ${roc_curve} WHERE tpr + fpr IS NOT NULL ORDER BY threshold DESC",
        data_dir,
    ).to_pandas()
    actual = approx_auc_ks(spark, data_dir).collect()
    assert sorted(row.model_name for row in actual) == sorted(set(curves.model_name))
    for row in actual:
        curve = curves[curves.model_name == row.model_name]
        gaps = curve.tpr - curve.fpr
        assert (row.n_positive, row.n_negative) == (curve.tp.max(), curve.fp.max())
        assert row.auc == pytest.approx(
            np.trapezoid([0, *curve.tpr], [0, *curve.fpr]), abs=0.001
        )
        assert row.ks == pytest.approx(gaps.max(), abs=0.001)
        gap_at_cutoff = (
            0 if row.cutoff is None else gaps[curve.threshold >= row.cutoff].iloc[-1]
        )
        assert gap_at_cutoff == pytest.approx(gaps.max(), abs=0.002)


def test_clustering_recovers_synthetic_segments(spark, tmp_path):
    rng = np.random.default_rng(4)
    codes = ["5812", "4111", "7011", "8011", "5651"]
    transactions = [
        {
            "customer_id": customer,
            "merchant_code": code,
            "amount": rng.integers(1, 30) + 200 * (code == favourite),
        }
        for customer, favourite in enumerate(codes * 40)
        for code in codes
    ]
    actual = spend_clusters(
        spark, write_tables(tmp_path, card_transactions=transactions)
    ).collect()
    segment_cluster_pairs = {(row.customer_id % 5, row.cluster_id) for row in actual}
    assert len(actual) == 200
    assert sorted(cluster for _, cluster in segment_cluster_pairs) == list(range(5))


@pytest.mark.parametrize("tables", ["messy_dir", "small_dir"])
def test_customers_are_assigned_to_nearest_centroid(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    actual = (
        spend_clusters(spark, data_dir).toPandas().set_index("customer_id").sort_index()
    )
    shares = actual.drop(columns="cluster_id")
    query = "SELECT customer_id, 'share_' || merchant_group AS part, amount::DOUBLE AS x FROM ${purchases} WHERE x > 0"
    spend = (
        run_sql(query, data_dir)
        .to_pandas()
        .pivot_table("x", "customer_id", "part", "sum", fill_value=0)
    )
    np.testing.assert_allclose(
        shares, spend.div(spend.sum(axis=1), axis=0)[shares.columns]
    )
    centroids = shares.groupby(actual.cluster_id).mean().to_numpy()
    nearest = np.linalg.norm(shares.to_numpy()[:, None] - centroids, axis=2).argmin(
        axis=1
    )
    assert len(centroids) == 5
    assert (nearest == actual.cluster_id).all()


def test_clustering_handles_fewer_customers_than_clusters(spark, empty_dir, tmp_path):
    assert spend_clusters(spark, empty_dir).isEmpty()
    data_dir = write_tables(
        tmp_path,
        card_transactions=[
            {"customer_id": 1, "amount": 5},
            {"customer_id": 2, "amount": 9},
        ],
    )
    assert [row.cluster_id for row in spend_clusters(spark, data_dir).collect()] == [
        0,
        0,
    ]
