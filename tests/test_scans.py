"""Test that jobs avoid redundant table scans. All test data is synthetic."""

from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from cardmill.months import Months
from cardmill.operators.skew import HotKeys
from cardmill.operators.transactions import (
    HotCardCache,
    online_transactions,
    settled_transactions,
)
from cardmill.plans.features.backfill import FEATURE_JOBS, backfill, feature_profiles
from cardmill.sources.partitioned import BatchTable
from cardmill.sources.tables import create_local_df
from cardmill.specs import get_sql_spec
from cardmill.streaming.ledger import BatchExtent
from cardmill.streaming.transactions import stream_spending_totals
from tests.compare import assert_same_rows, to_sorted_tuples, count_rows_read, run_sql
from tests.samples import append_data_file, make_df, write_tables

JUNE = Months.of("202406")
EDGE_CASE_ROWS = [
    {"amount": 7, "online_flag": "Y", column: None}
    for column in (
        "customer_id",
        "card_no",
        "ref_no",
        "sales_date",
        "amount",
        "online_flag",
        "send_status",
    )
]
# Card 1 is a hot key in settled transactions; card 2 is a hot key only in online transactions.
TRANSACTIONS = [
    *({"customer_id": i, "card_no": i, "amount": i} for i in range(1000)),
    *({"card_no": 1, "ref_no": i, "amount": 5} for i in range(500)),
    *({"card_no": 2, "ref_no": i, "amount": 3, "online_flag": "Y"} for i in range(40)),
    *EDGE_CASE_ROWS * 2,
]


@pytest.fixture(scope="module")
def sales_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("sales"), card_transactions=TRANSACTIONS
    )


@pytest.mark.parametrize("table", ["spending", "digital"])
def test_hot_card_detection_and_partition_sizing_share_one_scan(
    spark, sales_dir, table
):
    assert count_rows_read(
        spark, lambda: FEATURE_JOBS[table].compute(spark, sales_dir, JUNE)
    ) == len(TRANSACTIONS)


def test_backfill_scans_transactions_once_for_counts_and_once_per_table(
    spark, sales_dir, tmp_path
):
    def run_backfill():
        return backfill(spark, sales_dir, ["spending", "digital"], target=str(tmp_path))

    assert count_rows_read(spark, run_backfill) == 3 * len(TRANSACTIONS)
    assert count_rows_read(spark, run_backfill) == 0
    assert_same_rows(run_backfill(), run_sql(get_sql_spec(backfill), sales_dir))


def test_profiles_scan_transactions_once_for_counts_and_once_per_table(spark, tmp_path):
    # With only two customers, reading the stored features back adds fewer rows than one extra scan would.
    sales = [*(row | {"customer_id": 1} for row in TRANSACTIONS), *EDGE_CASE_ROWS]
    data_dir = write_tables(tmp_path, card_transactions=sales)
    results = []
    assert (
        count_rows_read(
            spark, lambda: results.append(feature_profiles(spark, data_dir))
        )
        // len(sales)
        == 3
    )
    assert_same_rows(results[0], run_sql(get_sql_spec(feature_profiles), data_dir))


def test_shared_scan_matches_per_table_hot_key_detection(spark):
    session = spark.newSession()
    session.conf.set("spark.cardmill.hotKeyRows", "20")
    transactions_df = make_df(session, "card_transactions", *TRANSACTIONS)
    cache = HotCardCache()
    hot_cards = cache.of(transactions_df, JUNE)
    for actual, filter_fn, card_no in (
        (hot_cards.settled, settled_transactions, 1),
        (hot_cards.online, online_transactions, 2),
    ):
        df = filter_fn(transactions_df, JUNE)
        expected = HotKeys.find(df, ["card_no"])
        assert actual.n_rows == expected.n_rows == df.count()
        assert to_sorted_tuples(
            df.filter(actual.is_hot)
            .filter("card_no IN (1, 2)")
            .select("card_no")
            .distinct()
        ) == [(card_no,)]
        assert df.filter(actual.n_parts != expected.n_parts).isEmpty()
    assert [
        hot_keys.n_rows for hot_keys in cache.of(transactions_df, Months.of("202405"))
    ] == [0, 0]


@pytest.fixture
def large_batches(spark):
    """Return a session that treats every micro-batch as large and targets few rows per task."""
    session = spark.newSession()
    session.conf.set("spark.cardmill.broadcastRows", "0")
    session.conf.set("spark.cardmill.taskRows", "500")
    return session


def test_large_batch_is_scanned_once_for_counts_and_once_per_shuffle(
    large_batches, tmp_path, monkeypatch, capsys
):
    def explain_and_add(table, df, *args, **kwargs):
        df.explain()
        return original_add(table, df, *args, **kwargs)

    def run_stream():
        return stream_spending_totals(
            large_batches, str(tmp_path / "data"), str(tmp_path / "out")
        )

    original_add = BatchTable.add
    monkeypatch.setattr(BatchTable, "add", explain_and_add)
    # The daily and monthly totals are small, so reading them adds fewer rows than one extra scan would.
    sales = [
        {"ref_no": i, "sales_date": 20240601 + i % 20, "amount": 2} for i in range(2000)
    ]
    append_data_file(tmp_path / "data", "card_transactions", sales + EDGE_CASE_ROWS)
    assert count_rows_read(large_batches, run_stream) // len(sales) == 3

    reversals = [
        row | {"amount": -1 - row["ref_no"] % 3, "reverse_adj": "3"} for row in sales
    ]
    append_data_file(
        tmp_path / "data", "card_transactions", reversals + EDGE_CASE_ROWS * 2
    )
    assert count_rows_read(large_batches, run_stream) // len(sales + reversals) == 3
    assert capsys.readouterr().out.count("+- Exchange") == 4

    full_data_dir = write_tables(
        tmp_path / "whole", card_transactions=sales + reversals + EDGE_CASE_ROWS
    )
    assert_same_rows(
        run_stream(), run_sql(get_sql_spec(stream_spending_totals), full_data_dir)
    )


def test_daily_counts_produce_balanced_date_range_partitions(large_batches):
    daily_counts = Counter(
        {date(2024, 6, day): 3000 if day == 9 else 100 for day in range(1, 31)}
    )
    days = [*daily_counts.elements(), None]
    df = create_local_df(large_batches, enumerate(days), "owner long, day date")
    partitioned_df = BatchExtent(["202406"], "day", daily_counts, False).in_day_order(
        df, ["owner"]
    )
    partitions = sorted(
        partitioned_df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.min("day"), F.max("day"))
        .collect()
    )
    assert sum(size for _, size, *_ in partitions) == len(days)
    assert max(size for _, size, *_ in partitions) < 600
    boundaries = [day for _, _, *date_range in partitions for day in date_range]
    assert boundaries == sorted(boundaries)


def test_detects_hot_key_on_high_volume_day(large_batches):
    large_batches.conf.set("spark.cardmill.hotKeyRows", "100")
    events = [
        *((owner, date(2024, 6, 1 + owner % 30)) for owner in range(2400)),
        *[(None, date(2024, 6, 9))] * 600,
    ]
    df = create_local_df(large_batches, events, "owner long, day date")
    extent = BatchExtent(["202406"], "day", Counter(day for _, day in events), False)
    non_hot_df = df.filter(~extent.find_hot(df, ["owner", "day"]))
    assert non_hot_df.filter("owner IS NULL").isEmpty() and non_hot_df.count() > 2300
