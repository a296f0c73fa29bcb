"""Test that physical plans scale to large tables: pushdown, shuffles, broadcasts and skew handling."""

import re

import pytest
from pyspark.sql import functions as F

from cardmill.months import Months
from cardmill.operators.joins import broadcast_if_small, union_by_name
from cardmill.operators.ranking import with_running_totals
from cardmill.operators.skew import HotKeys, skew_aware_join
from cardmill.operators.transactions import purchases
from cardmill.plans.features.modeling import compute_feature_tables
from cardmill.plans.features.spending import SPENDING
from cardmill.plans.ledger.refunds import net_spend_monthly
from cardmill.plans.portfolio.spend import top_spenders
from cardmill.plans.repayment.timeline import pay_history_timeline
from tests.samples import make_df, write_tables

N_ROWS = 30_000


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode=mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def without_broadcasts(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def get_shuffle_keys(plan):
    return [
        re.sub(r"#\d+L?", "", keys)
        for keys in re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan)
    ]


def largest_partition_fraction(df):
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == N_ROWS
    return max(sizes) / N_ROWS


def with_hot_key(col_name):
    """Return a skewed key column: 0 in every third row and the value of `col_name` otherwise."""
    return F.when(F.col("id") % 3 == 0, 0).otherwise(F.col(col_name))


def test_pushes_down_month_and_status_filters_and_prunes_unused_columns(
    spark, tiny_dir, plan_of
):
    plan = plan_of(SPENDING.compute(spark, tiny_dir, Months.of("202406")), "formatted")
    pushed_filters = " ".join(re.findall(r"PushedFilters: .*", plan))
    assert "EqualTo(send_status,1)" in pushed_filters
    assert "GreaterThanOrEqual(sales_date,20240601)" in pushed_filters
    assert not re.search("ReadSchema: .*(loaded_at|online_flag|limit_shop)", plan)


def test_cleaning_and_card_lookup_share_one_transaction_shuffle(
    without_broadcasts, tiny_dir, plan_of
):
    plan = plan_of(SPENDING.compute(without_broadcasts, tiny_dir, Months.of("202406")))
    aggregation_keys = ["customer_id, month", "customer_id, month, parts"]
    transaction_keys = ["card_no"]
    assert get_shuffle_keys(plan) == [
        *aggregation_keys,
        *transaction_keys,
        "card_no",
        "card_no, card_type",
    ]


def test_hot_card_does_not_trigger_second_full_scan(spark, tmp_path, plan_of):
    session = spark.newSession()
    session.conf.set("spark.cardmill.hotKeyRows", "100")
    transactions = [
        {"card_no": i * (i % 3 > 0), "ref_no": i, "amount": 1} for i in range(3000)
    ]
    cards = [{"card_no": 0}, {"card_no": 0, "business_code": "Z01"}]
    data_dir = write_tables(tmp_path, card_transactions=transactions, cards=cards)
    features_df = SPENDING.compute(session, data_dir, Months.of("202406"))
    assert "card_no, _part" in get_shuffle_keys(plan_of(features_df))
    assert (
        len(re.findall("ReadSchema: .*amount", plan_of(features_df, "formatted"))) == 1
    )
    assert tuple(features_df.select("count_spending", "count_spending_yc").first()) == (
        4000,
        1000,
    )


def test_model_inputs_scan_payments_once_and_skip_promotions(spark, tiny_dir, plan_of):
    plan = plan_of(
        union_by_name(
            compute_feature_tables(spark, tiny_dir, Months.of("202406")).values()
        ),
        "formatted",
    )
    assert (
        plan.count("/payments.parquet"),
        plan.count("/promo_responses.parquet"),
    ) == (1, 0)


@pytest.mark.parametrize(
    ("job", "n_shuffles"), [(net_spend_monthly, 2), (pay_history_timeline, 1)]
)
def test_downstream_steps_reuse_first_shuffle(
    spark, tiny_dir, plan_of, job, n_shuffles
):
    assert len(get_shuffle_keys(plan_of(job(spark, tiny_dir)))) == n_shuffles


def test_top_n_limit_is_applied_before_shuffle(spark, tiny_dir, plan_of):
    assert re.search(
        r"WindowGroupLimit .* Partial", plan_of(top_spenders(spark, tiny_dir))
    )


def test_lookup_is_broadcast_only_within_row_threshold(without_broadcasts, plan_of):
    without_broadcasts.conf.set("spark.cardmill.broadcastRows", "10")
    df = without_broadcasts.range(100)
    assert "BroadcastHashJoin" in plan_of(
        df.join(broadcast_if_small(df.filter("id < 10")), "id")
    )
    assert "Broadcast" not in plan_of(
        df.join(broadcast_if_small(df.filter("id < 11")), "id")
    )


def test_uniformly_distributed_keys_are_not_hot(strained_spark):
    assert HotKeys.find(strained_spark.range(N_ROWS), ["id"]).is_hot is None


@pytest.mark.parametrize(
    "shared", [["card_no"], ["card_no", "ref_no"]], ids=["hot card", "hot group"]
)
def test_skewed_transactions_are_balanced_across_partitions(strained_spark, shared):
    template_df = make_df(strained_spark, "card_transactions", {})
    df = template_df.withColumn(
        "id", F.explode(F.sequence(F.lit(1), F.lit(N_ROWS)))
    ).repartition(8)
    df = df.withColumns(dict.fromkeys(["card_no", "ref_no", "amount"], F.col("id")))
    assert (
        largest_partition_fraction(
            purchases(df.withColumns({key: with_hot_key(key) for key in shared}))
        )
        < 0.15
    )


def test_skew_aware_join_keeps_hot_key_rows_distributed(without_broadcasts):
    without_broadcasts.conf.set(
        "spark.sql.adaptive.coalescePartitions.enabled", "false"
    )
    lookup_df = without_broadcasts.range(N_ROWS, numPartitions=8)
    skewed_df = lookup_df.withColumn("id", with_hot_key("id"))
    assert largest_partition_fraction(skewed_df.join(lookup_df, "id")) > 1 / 3
    assert (
        largest_partition_fraction(
            skew_aware_join(skewed_df, lookup_df, ["id"], "inner")
        )
        < 0.15
    )


def test_skew_aware_join_matches_hot_key_across_integer_types(strained_spark):
    df = strained_spark.range(50).selectExpr("7 AS id")
    assert skew_aware_join(df, strained_spark.range(10), ["id"], "inner").count() == 50


def test_single_group_running_totals_are_balanced_across_partitions(strained_spark):
    df = strained_spark.range(N_ROWS).withColumn("model", F.lit("only"))
    assert (
        largest_partition_fraction(
            with_running_totals(df, ["model"], ["id"], ["id"]).filter("id_through >= 0")
        )
        < 0.2
    )
