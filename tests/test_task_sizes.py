"""Partition counts scale with the input so that task size stays bounded. All test data is synthetic."""

import re

import pytest

from cardmill.ml.training import repartition_for_fit
from cardmill.months import Months
from cardmill.plans.features.backfill import FEATURE_JOBS
from cardmill.plans.features.modeling import (
    assemble_model_inputs,
    compute_feature_tables,
)
from cardmill.plans.limits.uplift import _build_point_in_time_inputs
from cardmill.registry import discover_jobs
from cardmill.sources.scans import scan_period
from cardmill.sources.tables import read_table
from cardmill.specs import get_sql_spec
from tests.compare import assert_same_rows, run_sql
from tests.samples import write_tables

N_CUSTOMERS, TASK_ROWS = 240, 20


@pytest.fixture(scope="module")
def portfolio_dir(tmp_path_factory):
    cardholders = [{"customer_id": i, "card_no": i} for i in range(N_CUSTOMERS)]
    return write_tables(
        tmp_path_factory.mktemp("portfolio"),
        cards=cardholders,
        card_transactions=[
            row | {"amount": row["card_no"], "online_flag": "Y"} for row in cardholders
        ],
        payments=[
            row | {"payment_date": 20240601, "payment_amount": 5, "payment_type": "4"}
            for row in cardholders
        ],
        payment_status=cardholders,
        customer_attributes=[
            row | {"is_increase": row["card_no"] % 3 == 0} for row in cardholders
        ],
    )


@pytest.fixture
def small_tasks(spark):
    """Return a session with one shuffle partition by default and a low target row count per task."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    session.conf.set("spark.cardmill.taskRows", str(TASK_ROWS))
    return session


@pytest.fixture
def is_bounded(capsys):
    """Return a check that a plan hash-partitions the portfolio by exactly the given keys into enough partitions."""

    def has_enough_partitions(df, partition_keys):
        df.explain()
        plan = re.sub(r"#\d+L?", "", capsys.readouterr().out)
        partition_counts = re.findall(
            rf"Exchange hashpartitioning\({partition_keys}, (\d+)\)", plan
        )
        return max(map(int, partition_counts), default=0) >= N_CUSTOMERS / TASK_ROWS

    return has_enough_partitions


@pytest.fixture
def checked(small_tasks, portfolio_dir):
    """Return a function that runs a job on the portfolio and returns the result, validated against its SQL spec."""

    def run_and_validate(job_name):
        job = discover_jobs()[job_name]
        assert_same_rows(
            result_df := job(small_tasks, portfolio_dir),
            run_sql(get_sql_spec(job), portfolio_dir),
        )
        return result_df

    return run_and_validate


@pytest.mark.parametrize(
    ("n_rows", "n_fits", "n_tasks"),
    [(240_000, 1, 16), (240_000, 10, 2), (15_000, 10, 1), (20_000_000, 10, 20)],
)
def test_parallel_fits_use_fewer_small_partitions(spark, n_rows, n_fits, n_tasks):
    assert (
        repartition_for_fit(
            spark.range(100), ["id"], n_rows, n_fits
        ).rdd.getNumPartitions()
        == n_tasks
    )


def test_feature_screening_bounds_customers_per_task(small_tasks, checked, is_bounded):
    small_tasks.conf.set("spark.cardmill.taskRows", str(15 * TASK_ROWS))
    assert is_bounded(checked("screen_candidate_features"), "customer_id")


@pytest.mark.parametrize(
    ("table", "keys"),
    [
        ("payment", "customer_id, month"),
        ("digital", "customer_id, month"),
        ("account", "customer_id"),
    ],
)
def test_feature_tables_have_bounded_task_size(
    small_tasks, portfolio_dir, is_bounded, table, keys
):
    assert is_bounded(
        FEATURE_JOBS[table].compute(small_tasks, portfolio_dir, Months.of("202406")),
        keys,
    )


def test_partition_sizing_counts_each_payment_once_per_statistics_block(
    small_tasks, checked, is_bounded
):
    small_tasks.conf.set("spark.cardmill.taskRows", str(3 * TASK_ROWS))
    assert is_bounded(checked("single_payment_figures"), "customer_id, month")


def test_payment_type_statistics_have_bounded_task_size(checked, is_bounded):
    assert is_bounded(checked("type_4_payment_figures"), "customer_id, month")


def test_daily_payment_statistics_have_bounded_task_size(checked, is_bounded):
    assert is_bounded(checked("daily_payment_figures"), "customer_id, month")


def test_spend_cube_has_bounded_task_size(checked, is_bounded):
    assert is_bounded(checked("portfolio_spend_cube"), "customer_id")


def test_model_inputs_have_bounded_task_size(small_tasks, portfolio_dir, is_bounded):
    attributes_scan = scan_period(
        read_table(small_tasks, portfolio_dir, "customer_attributes"), "date_of_data"
    )
    feature_tables = compute_feature_tables(
        small_tasks, portfolio_dir, Months.of("202406")
    )
    empty_tables = {name: df.limit(0) for name, df in feature_tables.items()}
    assert is_bounded(
        assemble_model_inputs(attributes_scan, empty_tables), "customer_id"
    )


def test_reversal_audit_has_bounded_task_size(checked, is_bounded):
    assert is_bounded(checked("reversal_audit"), "card_no")


def test_uplift_point_in_time_inputs_have_bounded_task_size(
    small_tasks, portfolio_dir, is_bounded
):
    inputs_df = _build_point_in_time_inputs(small_tasks, portfolio_dir)
    assert is_bounded(inputs_df, "customer_id") and is_bounded(
        inputs_df, "customer_id, month"
    )


def test_wide_spending_features_have_bounded_task_size(
    small_tasks, portfolio_dir, is_bounded
):
    features_df = FEATURE_JOBS["spending"].compute(
        small_tasks, portfolio_dir, Months.of("202406")
    )
    assert is_bounded(features_df, "customer_id, month")


def test_refund_matching_has_bounded_task_size(checked, is_bounded):
    assert is_bounded(checked("net_spend_monthly"), "card_no")
