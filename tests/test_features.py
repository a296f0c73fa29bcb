"""Check the business rules of the four feature tables against hand-computed cases."""

import csv
import logging
from dataclasses import replace
from datetime import date

import pytest

from cardmill.errors import DataCheckError
from cardmill.months import Months
from cardmill.operators.limit_stats import deduplicate_limit_changes
from cardmill.operators.transactions import purchases
from cardmill.plans.features.account import account_features
from cardmill.plans.features.backfill import FEATURE_JOBS, backfill
from cardmill.plans.features.digital import digital_features
from cardmill.plans.features.modeling import assemble_model_inputs, modeling_table
from cardmill.plans.features.payment import PAYMENT, payment_features, payment_monthly
from cardmill.plans.features.publishing import FeatureJob
from cardmill.plans.features.spending import spending_features
from cardmill.sources.scans import scan_period
from cardmill.sources.tables import read_table
from cardmill.specs import get_sql_spec
from tests.compare import assert_same_rows, list_data_files, to_sorted_tuples, run_sql
from tests.faults import stops_at
from tests.samples import make_df, write_tables

JUNE = Months.of("202406")


def sale(amount, **columns):
    return {"amount": amount, **columns}


def reversal(amount, **columns):
    return sale(amount, reverse_adj="3", **columns)


def payment(day, amount, **columns):
    return {"payment_date": day, "payment_amount": amount, **columns}


def limit_change(day, limit, **columns):
    return {"input_date": day, "limit_amount_to": limit, **columns}


@pytest.mark.parametrize("session", ["spark", "strained_spark"])
@pytest.mark.parametrize(
    ("rows", "left"),
    [
        pytest.param([sale(100), reversal(-100)], [], id="full reversal"),
        pytest.param([sale(100), reversal(-40)], [100], id="partial reversal"),
        pytest.param([sale(100), sale(-100)], [100], id="unmarked refund"),
        pytest.param(
            [sale(0.1), sale(0.2), reversal(-0.3)],
            [],
            id="sum that is zero only in decimals",
        ),
        pytest.param(
            [sale(100, ref_no=None), reversal(-100, ref_no=None)],
            [],
            id="missing number",
        ),
        pytest.param(
            [sale(100), sale(100, online_flag="Y"), reversal(-100)],
            [],
            id="copy counts once",
        ),
        pytest.param(
            [sale(100), reversal(-100, send_status=0)], [100], id="unsettled reversal"
        ),
        pytest.param([sale(0), sale(None)], [0], id="zero stays and null goes"),
    ],
)
def test_purchases_exclude_fully_reversed_sales(request, session, rows, left):
    transactions = make_df(request.getfixturevalue(session), "card_transactions", *rows)
    assert to_sorted_tuples(purchases(transactions), "amount") == [
        (amount,) for amount in left
    ]


def test_spending_by_segment_and_card_type(spark):
    transactions = make_df(
        spark,
        "card_transactions",
        sale(10, merchant_code="5812", sub_prod_type="JP"),
        sale(30, merchant_code="5812", card_no=99, sales_date=20240620),
        sale(500, sales_date=20240701),
    )
    dual_type_cards = make_df(
        spark, "cards", {"business_code": "Z01"}, {"business_code": "A01"}
    )
    (row,) = spending_features(transactions, dual_type_cards, JUNE).collect()
    assert len(row) == 179
    assert (row.count_spending, row.count_spending_cr, row.count_spending_yc) == (
        3,
        2,
        1,
    )
    assert (
        row.sum_amt,
        row.avg_amt_merchant_group_restaurants_cr,
        row.max_amt_sub_prod_type_jp,
    ) == (50, 20, 10)
    assert row.last_date_merchant_group_restaurants == date(2024, 6, 20)
    assert row.last_date_merchant_group_restaurants_yc == date(2024, 6, 15)
    assert row.count_spending_merchant_group_fashion is None


def test_digital_features_cover_buyers_and_responders(spark):
    transactions = make_df(
        spark, "card_transactions", sale(70, online_flag="Y"), reversal(-70)
    )
    channels = [(2, "W"), (2, "W"), (2, "w"), (2, "M"), (2, "C"), (3, "S")]
    responses = [
        {"customer_id": customer, "channel": channel, "sent_date": 20240601}
        for customer, channel in channels
    ]
    features = digital_features(
        transactions, make_df(spark, "promo_responses", *responses), JUNE
    )
    assert len(features.columns) == 65
    assert to_sorted_tuples(
        features, "customer_id", "sum_ol_amt", "count_promo_web", "pct_ol_promo"
    ) == [
        (1, 70, None, None),
        (2, None, 2, 0.75),
        (3, None, 0, None),
    ]


def test_billing_cycle_runs_from_11th_to_10th(spark):
    days = [20240510, 20240511, 20240607, 20240615, 20240710, 20240711]
    payments = make_df(
        spark, "payments", *(payment(day, 10**i) for i, day in enumerate(days))
    )
    status = make_df(
        spark, "payment_status", *({"pay_history_all": code} for code in "AX1")
    )
    features = payment_features(status, payments, JUNE)
    assert to_sorted_tuples(
        features, "no_day_bf_due", "no_day_pass_due", "sum_pmt_amt"
    ) == [
        (None, None, 110),
        (None, 5, 110),
        (-3, None, 110),
    ]
    due_day_5_features = payment_features(
        status.filter("pay_history_all = 'X'"), payments, JUNE, due_day=5
    )
    assert to_sorted_tuples(due_day_5_features, "no_day_pass_due", "sum_pmt_amt") == [
        (2, 11)
    ]


@pytest.mark.parametrize("session", ["spark", "strained_spark"])
@pytest.mark.parametrize(
    ("payments", "single", "daily"),
    [
        (
            [payment(20240601, 10), payment(20240601, 30), payment(20240602, 50)] * 2,
            (3, 90, 30, 30),
            (2, 90, 45, 45),
        ),
        ([payment(20240601, None)] * 2, (0, 0, None, None), (1, 0, 0, 0)),
    ],
)
def test_per_payment_and_daily_aggregates(request, session, payments, single, daily):
    spark = request.getfixturevalue(session)
    row = payment_features(
        make_df(spark, "payment_status", {}),
        make_df(spark, "payments", *payments),
        JUNE,
    ).first()
    metrics = ("count_pmt", "sum_pmt_amt", "avg_pmt_amt", "md_pmt_amt")
    assert tuple(row[metric] for metric in metrics) == single
    assert tuple(row[f"{metric}_daily"] for metric in metrics) == daily
    assert row.count_pmt_payment_type_4 is None


def test_null_new_limit_drops_change_by_default(spark):
    changes = make_df(
        spark,
        "limit_changes",
        *(limit_change("20240601", limit) for limit in (5000, 8000, None)),
    )
    assert to_sorted_tuples(deduplicate_limit_changes(changes), "limit_amount_to") == []
    assert to_sorted_tuples(
        deduplicate_limit_changes(changes, nulls_win=False), "limit_amount_to"
    ) == [(8000,)]


def test_account_features(spark):
    cards = make_df(
        spark,
        "cards",
        {"card_no": 10, "limit_shop": 1, "expire_date": "20240601"},
        {
            "card_no": 11,
            "limit_shop": 2,
            "expire_date": "20240531",
            "last_incre_limit_date": "20240630",
        },
        {"card_no": 12, "limit_shop": 3, "last_incre_limit_date": "20240701"},
        {"customer_id": 2, "last_reduce_limit_date": None},
    )
    limits = {10: 100, 11: 900, 77: 900}
    snapshots = [
        {"card_no": card, "limit_cr": limit, "available_cr_limit": 25}
        for card, limit in limits.items()
    ]
    changes = [
        limit_change("20240601", 9000),
        limit_change("20240605", 5000),
        limit_change("20240605", 7000, card_no=11),
    ]
    sources = (
        cards,
        make_df(spark, "card_snapshots", *snapshots),
        make_df(spark, "limit_changes", *changes),
    )
    (row,) = account_features(*sources, JUNE).collect()
    assert (row.limit_shop, row.last_incre_limit_date, row.last_reduce_limit_date) == (
        2,
        date(2024, 6, 30),
        None,
    )
    assert (row.limit_cr, row.pct_available_cr_limit) == (100, 0.25)
    assert (
        row.count_inc,
        row.max_limit,
        row.last_inc_limit_amount_to,
        row.count_chg,
    ) == (2, 9000, 7000, None)


def test_feature_job_logs_counts_writes_profile_and_is_idempotent(
    spark, tmp_path, caplog
):
    data_dir = write_tables(
        tmp_path / "data", payments=[payment(20240601, 10)] * 2, payment_status=[{}, {}]
    )
    caplog.set_level(logging.INFO, "cardmill")
    for _ in range(2):
        assert (
            payment_monthly(
                spark, data_dir, "202406", target=str(tmp_path / "out")
            ).count()
            == 2
        )
    assert "'payments': 2, 'distinct payments': 1" in caplog.text
    (profile_path,) = (
        tmp_path / "out/profiles/feature_table=payment/date_of_data=202406"
    ).glob("*.csv")
    column_stats = {
        row["column_name"]: row
        for row in csv.DictReader(profile_path.read_text().splitlines())
    }
    assert (
        column_stats["sum_pmt_amt"]["n_values"],
        column_stats["sum_pmt_amt"]["p50"],
    ) == ("2", "10.0")


def test_feature_job_writes_nothing_on_row_count_mismatch(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", payment_status=[{}, {}])
    lossy_job = replace(
        PAYMENT,
        build=lambda *sources, **options: PAYMENT.build(*sources, **options).distinct(),
    )
    with pytest.raises(DataCheckError, match="2 rows into 1"):
        lossy_job.run(spark, data_dir, "202406", str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_backfill_resumes_and_matches_single_month_runs(spark, tiny_dir, tmp_path):
    def run_backfill(months, subdir="resumed", **options):
        backfill(
            spark,
            tiny_dir,
            ["payment"],
            months,
            str(tmp_path / subdir),
            months_per_step=2,
            **options,
        )
        return list_data_files(tmp_path / subdir)

    with stops_at(FeatureJob, "store", call=2):
        run_backfill("202401-202403")
    first_step_files = list_data_files(tmp_path / "resumed")
    all_files = run_backfill("202401-202403")
    assert first_step_files and first_step_files < all_files

    with stops_at(FeatureJob, "store"):
        run_backfill("202402", rebuild=True)
    assert {path.parent.name for path in run_backfill("202401-202403") ^ all_files} == {
        "date_of_data=202402"
    }

    for month in ("202403", "202401", "202402"):
        run_backfill(month, "singly", profiles=True)
    assert len(list((tmp_path / "singly/profiles").rglob("*.csv"))) == 3
    assert_same_rows(
        *(
            PAYMENT.read(spark, str(tmp_path / subdir))
            for subdir in ("resumed", "singly")
        )
    )


@pytest.mark.parametrize(
    "options", [{"months": "202401,202413"}, {"jobs": ["payment", "weather"]}]
)
def test_backfill_validates_arguments_before_writing(
    spark, tiny_dir, tmp_path, options
):
    with pytest.raises(ValueError, match="202413|weather"):
        backfill(spark, tiny_dir, target=str(tmp_path), **options)
    assert not list(tmp_path.iterdir())


def test_modeling_table_from_stored_features_matches_sql_spec(
    spark, messy_dir, tmp_path
):
    backfill(spark, messy_dir, months="202307-202412", target=str(tmp_path))
    actual = modeling_table(spark, messy_dir, features=str(tmp_path))
    assert_same_rows(actual, run_sql(get_sql_spec(modeling_table), messy_dir))


def test_modeling_table_rejects_duplicate_feature_keys(spark, tiny_dir):
    features = {
        name: job.compute(spark, tiny_dir, JUNE) for name, job in FEATURE_JOBS.items()
    }
    features["payment"] = features["payment"].dropDuplicates(["customer_id"])
    attributes = scan_period(
        read_table(spark, tiny_dir, "customer_attributes"), "date_of_data", JUNE
    )
    assert (
        len(assemble_model_inputs(attributes, features).collect()) == attributes.count()
    )
    features["account"] = features["account"].union(features["account"])
    with pytest.raises(Exception, match="repeats a month of customer"):
        assemble_model_inputs(attributes, features).collect()
