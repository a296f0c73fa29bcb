"""Streaming jobs match their batch results regardless of arrival order, micro-batch boundaries or failures."""

import random
from datetime import date

import pytest

from cardmill.errors import DataCheckError
from cardmill.sources.lookups import LookupSnapshot
from cardmill.sources.partitioned import BatchTable, PartitionedTable
from cardmill.sources.streams import read_stream
from cardmill.specs import get_sql_spec
from cardmill.streaming import ledger
from cardmill.streaming.ledger import BatchExtent
from cardmill.streaming.limits import stream_latest_limits
from cardmill.streaming.loading import load_transactions
from cardmill.streaming.payments import stream_payment_cycles
from cardmill.streaming.promotions import stream_promo_conversions
from cardmill.streaming.transactions import (
    stream_limit_alerts,
    stream_spending_totals,
    stream_transaction_dedup,
)
from tests.compare import (
    assert_same_rows,
    list_data_files,
    to_sorted_tuples,
    count_rows_scanned,
    run_sql,
)
from tests.faults import stops_at
from tests.samples import append_data_file, generate_messy_tables, write_tables

STREAMING_TABLES = ("card_transactions", "payments", "limit_changes", "promo_responses")


@pytest.mark.parametrize(
    ("job", "stop"),
    [
        (load_transactions, (BatchTable, "add", 4)),
        (stream_transaction_dedup, (BatchTable, "add", 3)),
        (stream_spending_totals, (PartitionedTable, "replace_keys", 2)),
        (stream_limit_alerts, (PartitionedTable, "_apply", 1)),
        (stream_payment_cycles, (BatchTable, "add", 2)),
        (stream_promo_conversions, (PartitionedTable, "replace_keys", 1)),
        (stream_latest_limits, (PartitionedTable, "_apply", 1)),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_matches_batch_result_with_late_unordered_data_and_mid_batch_failure(
    spark, messy_dir, tmp_path, job, stop
):
    tables = {
        name: random.Random(3).sample(rows, len(rows))
        for name, rows in generate_messy_tables().items()
    }
    input_dir = tmp_path / "arrivals"
    target = str(tmp_path / "out")

    def append_part(part, days_old=0):
        for name in STREAMING_TABLES:
            append_data_file(input_dir, name, tables[name][part::3], days_old)

    append_part(0)
    append_part(1)
    data_dir = write_tables(input_dir, cards=tables["cards"])
    with stops_at(*stop):
        job(spark, data_dir, target=target)
    append_part(2, days_old=31)
    assert_same_rows(
        job(spark, data_dir, target=target), run_sql(get_sql_spec(job), messy_dir)
    )


def test_backlog_is_split_into_micro_batches_that_scan_only_affected_days(
    spark, tmp_path, monkeypatch
):
    for day in (20240601, 20240602, 20240603):
        append_data_file(
            tmp_path / "data",
            "card_transactions",
            [{"sales_date": day, "amount": x} for x in range(50)],
        )
    stream_spending_totals(spark, str(tmp_path / "data"), str(tmp_path / "out"))
    assert len(list((tmp_path / "out/checkpoint/commits").glob("[0-9]*"))) == 3

    scanned_row_counts = []
    original_rows_in = BatchExtent.rows_in

    def spy_rows_in(*args):
        scanned_row_counts.append(count_rows_scanned(df := original_rows_in(*args)))
        return df

    monkeypatch.setattr(BatchExtent, "rows_in", spy_rows_in)
    append_data_file(
        tmp_path / "data",
        "card_transactions",
        [{"sales_date": 20240602, "amount": 1000}],
    )
    totals_df = stream_spending_totals(
        spark, str(tmp_path / "data"), str(tmp_path / "out")
    )
    assert to_sorted_tuples(totals_df, "count_spending", "max_amt") == [(151, 1000)]
    assert max(scanned_row_counts) == 51


@pytest.mark.parametrize("job", [load_transactions, stream_transaction_dedup])
def test_modified_single_file_source_raises(spark, tmp_path, job):
    job(
        spark,
        write_tables(tmp_path / "data", card_transactions=[{"amount": 80}]),
        str(tmp_path / "out"),
    )
    data_dir = write_tables(
        tmp_path / "data", card_transactions=[{"amount": 80}, {"amount": 5}]
    )
    with pytest.raises(DataCheckError, match="has changed"):
        job(spark, data_dir, str(tmp_path / "out"))


def test_single_file_source_is_processed_once(spark, messy_dir, tmp_path):
    stream_transaction_dedup(spark, messy_dir, str(tmp_path))
    files_before = list_data_files(tmp_path)
    stream_transaction_dedup(spark, messy_dir, str(tmp_path))
    assert list_data_files(tmp_path) == files_before

    bad_date_query = "SELECT n_bad_date FROM ${source_quality_report} WHERE table_name = 'card_transactions'"
    undated_df = BatchTable(spark, str(tmp_path / "undated"), "load_month").read()
    assert [undated_df.count()] == run_sql(bad_date_query, messy_dir)[
        "n_bad_date"
    ].to_pylist()


def test_late_reversal_of_only_purchase_deletes_monthly_total(spark, tmp_path):
    def append_and_get_totals(row):
        append_data_file(tmp_path / "data", "card_transactions", [row])
        return to_sorted_tuples(
            stream_spending_totals(
                spark, str(tmp_path / "data"), str(tmp_path / "out")
            ),
            "sum_amt",
        )

    assert append_and_get_totals({"amount": 80}) == [(80,)]
    assert append_and_get_totals({"amount": -80, "reverse_adj": "3"}) == []


def test_late_refunds_update_and_retract_alert(spark, tmp_path):
    def append_and_get_alerts(*sales):
        append_data_file(
            tmp_path / "data",
            "card_transactions",
            [{"sales_date": day, "amount": x} for day, x in sales],
        )
        data_dir = write_tables(tmp_path / "data", cards=[{"limit_shop": 100}])
        return to_sorted_tuples(
            stream_limit_alerts(spark, data_dir, str(tmp_path / "out")),
            "alert_date",
            "running_amount",
        )

    assert append_and_get_alerts((20240605, 120), (20240620, 50)) == [
        (date(2024, 6, 5), 120)
    ]
    assert append_and_get_alerts((20240605, -20)) == [(date(2024, 6, 20), 150)]
    assert append_and_get_alerts((20240601, -50)) == []


def test_load_transactions_is_idempotent(spark, tiny_dir, tmp_path):
    first_result = load_transactions(spark, tiny_dir, str(tmp_path)).toArrow()
    assert_same_rows(load_transactions(spark, tiny_dir, str(tmp_path)), first_result)
    assert (
        dict(BatchTable(spark, str(tmp_path / "accepted")).read().dtypes)["sales_date"]
        == "date"
    )


@pytest.mark.parametrize("session", ["spark", "strained_spark"])
def test_alerts_reflect_cards_table_changes_for_any_batch_size(
    request, session, tmp_path
):
    def set_limit_and_get_alerts(limit):
        data_dir = write_tables(tmp_path / "data", cards=[{"limit_shop": limit}])
        alerts_df = stream_limit_alerts(
            request.getfixturevalue(session), data_dir, str(tmp_path / "out")
        )
        return to_sorted_tuples(alerts_df, "running_amount", "limit_shop")

    append_data_file(tmp_path / "data", "card_transactions", [{"amount": 120}])
    assert set_limit_and_get_alerts(100) == [(120, 100)]
    # The job retracts the alert but fails before saving the new limit to the lookup snapshot; the limit then reverts.
    with stops_at(LookupSnapshot, "remember"):
        set_limit_and_get_alerts(500)
    assert set_limit_and_get_alerts(100) == [(120, 100)]
    append_data_file(
        tmp_path / "data", "card_transactions", [{"card_no": 11, "amount": 1}]
    )
    assert set_limit_and_get_alerts(500) == []


def test_small_batch_of_limit_changes_does_not_rewrite_table(spark, tmp_path):
    def append_and_get_limits(card_numbers, day, amount):
        changes = [
            {"card_no": card_no, "input_date": day, "limit_amount_to": amount}
            for card_no in card_numbers
        ]
        append_data_file(tmp_path / "data", "limit_changes", changes)
        return to_sorted_tuples(
            stream_latest_limits(spark, str(tmp_path / "data"), str(tmp_path / "out")),
            "current_limit",
        )

    append_and_get_limits(range(5), "20240601", 10)
    files_before = list_data_files(tmp_path / "out")
    assert append_and_get_limits([0], "20240602", 7) == [(7,), *[(10,)] * 4]
    assert files_before < list_data_files(tmp_path / "out")
    assert append_and_get_limits(range(6), "20240501", 99) == [
        (7,),
        *[(10,)] * 4,
        (99,),
    ]
    assert spark.read.parquet(str(tmp_path / "out/current")).count() == 6


@pytest.mark.parametrize(
    "job",
    [
        stream_spending_totals,
        stream_limit_alerts,
        stream_payment_cycles,
        stream_promo_conversions,
    ],
)
def test_large_batches_skip_join_and_recover_from_failure(
    strained_spark, tmp_path, monkeypatch, job
):
    tables = {
        name: random.Random(5).sample(rows, len(rows))
        for name, rows in generate_messy_tables().items()
    }
    # Skew the data toward a single customer-day, using both distinct purchases and duplicates.
    tables["card_transactions"] += [
        {"ref_no": i * (i % 2), "amount": 3} for i in range(3000)
    ]
    input_dir = tmp_path / "arrivals"
    target = str(tmp_path / "out")
    for part in (0, 1):
        for name in STREAMING_TABLES:
            append_data_file(
                input_dir, name, tables[name][part::3] + tables[name][2::3]
            )
    data_dir = write_tables(input_dir, cards=tables["cards"])
    monkeypatch.delattr(ledger, "join_null_safe")
    with stops_at(BatchTable, "add", 4):
        job(strained_spark, data_dir, target=target)
    expected = run_sql(get_sql_spec(job), write_tables(tmp_path / "whole", **tables))
    assert_same_rows(job(strained_spark, data_dir, target=target), expected)


@pytest.mark.parametrize(("n_files", "expected"), [(4, [1, 1, 1, 1]), (7, [3, 3, 1])])
def test_remainder_files_add_no_extra_batch_when_there_are_enough_batches(
    spark, tmp_path, n_files, expected
):
    for i in range(n_files):
        append_data_file(tmp_path / "data", "card_transactions", [{"amount": i}])
    target, batch_sizes = str(tmp_path / "out"), []
    stream_df = read_stream(spark, str(tmp_path / "data"), "card_transactions", target)
    ledger.process_available_batches(
        stream_df, target, lambda batch_df, _: batch_sizes.append(batch_df.count())
    )
    assert batch_sizes == expected
