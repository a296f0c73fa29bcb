"""Table maintenance and validation jobs are idempotent and unaffected by input order or duplicates."""

from pathlib import Path

import pytest

from cardmill.errors import DataCheckError
from cardmill.operators.transactions import settled_transactions
from cardmill.plans.ledger.restatement import (
    CLOSED_AT,
    merge_late_transactions,
    spending_restatement,
    spending_totals,
)
from cardmill.plans.quality.keys import join_fanout_check
from cardmill.plans.scores.campaigns import campaign_list
from cardmill.plans.scores.upkeep import consent_purge, merge_scores, score_table_upsert
from cardmill.sources.partitioned import PartitionedTable
from cardmill.sources.tables import read_table, read_tables, get_table_path
from cardmill.specs import get_sql_spec
from tests.compare import assert_same_rows, list_data_files, to_sorted_tuples, run_sql
from tests.faults import stops_at
from tests.samples import make_df, utc, write_tables


def test_late_rows_insert_update_and_delete_customer_months(spark, tmp_path):
    late_arrival = {"loaded_at": utc(2024, 8, 1)}
    transactions = [
        {"customer_id": 1, "amount": 50},
        {"customer_id": 1, "amount": -50, "reverse_adj": "3", **late_arrival},
        {"customer_id": 2, "amount": 50},
        {"customer_id": 2, "amount": -50, "reverse_adj": "3"},
        {"customer_id": 2, "amount": 5, **late_arrival},
        {"customer_id": None, "amount": 1},
        {"customer_id": None, "amount": 2, **late_arrival},
        {"customer_id": 3, "amount": 9, "sales_date": 20240501},
        {"customer_id": 3, "amount": 9, "sales_date": 20240501, **late_arrival},
    ]
    data_dir = write_tables(tmp_path / "data", card_transactions=transactions)
    target = tmp_path / "totals"
    assert to_sorted_tuples(
        spending_restatement(spark, data_dir, target=str(target))
    ) == [
        (None, "202406", "update", 1, 1, 2, 3),
        (1, "202406", "delete", 1, 50, None, None),
        (2, "202406", "insert", None, None, 2, 55),
    ]

    table = PartitionedTable(spark, str(target))
    files_before = list_data_files(target)
    transactions_df, cards_df = read_tables(
        spark, data_dir, "card_transactions", "cards"
    )
    assert_same_rows(
        table.read(), spending_totals(settled_transactions(transactions_df), cards_df)
    )
    assert merge_late_transactions(
        table, transactions_df, cards_df, CLOSED_AT
    ).isEmpty()
    assert spending_restatement(spark, data_dir, target=str(target)).isEmpty()
    assert list_data_files(target) == files_before


@pytest.mark.parametrize("session", ["spark", "strained_spark"])
def test_restated_totals_reflect_cards_table_changes_for_any_late_row_count(
    request, session, tmp_path
):
    spark = request.getfixturevalue(session)
    late_row = {
        "customer_id": 2,
        "card_no": 11,
        "amount": 1,
        "loaded_at": utc(2024, 8, 1),
    }
    transactions_df = make_df(spark, "card_transactions", {"amount": 50}, late_row)
    table = PartitionedTable(spark, str(tmp_path))
    one_type_df = make_df(spark, "cards", {})
    both_types_df = make_df(spark, "cards", {}, {"business_code": "Z01"})
    table.replace(
        spending_totals(
            settled_transactions(transactions_df.filter("customer_id = 1")), one_type_df
        )
    )
    for cards_df, expected in ((both_types_df, (1, 2, 100)), (one_type_df, (1, 1, 50))):
        merge_late_transactions(table, transactions_df, cards_df, CLOSED_AT)
        assert to_sorted_tuples(
            table.read(), "customer_id", "count_spending", "sum_amt"
        ) == [expected, (2, 1, 1)]


def test_score_upsert_is_independent_of_delivery_order(spark, messy_dir, tmp_path):
    history_df = read_table(spark, messy_dir, "score_history")
    for year in (2025, 2023, 2024, 2023):
        table = merge_scores(
            history_df.filter(f"year(scored_at) = {year}"), str(year), str(tmp_path)
        )
    assert_same_rows(table.read(), run_sql(get_sql_spec(score_table_upsert), messy_dir))
    rejected_df = (
        PartitionedTable(spark, str(tmp_path / "rejected"), "delivery")
        .read()
        .drop("delivery")
    )
    assert_same_rows(
        rejected_df,
        run_sql("FROM score_history WHERE isfinite(score) IS NOT TRUE", messy_dir),
    )


def test_consent_purge_hard_deletes_rows_and_is_idempotent(spark, tmp_path):
    attributes = [
        {"customer_id": 1, "date_of_data": "202405", "consent_a": 0},
        {"customer_id": 1, "date_of_data": "202406"},
        {"customer_id": 1, "date_of_data": "202413", "consent_a": 0},
        {"customer_id": 2, "date_of_data": "202405"},
        {"customer_id": 2, "date_of_data": "202406", "consent_b": None},
    ]
    scores = [
        {"customer_id": 1},
        {"customer_id": 1},
        {"customer_id": 2},
        {"customer_id": 3, "date_of_data": "202401"},
    ]
    data_dir = write_tables(
        tmp_path / "data", customer_attributes=attributes, score_history=scores
    )
    source = Path(get_table_path(data_dir, "score_history"))
    target = tmp_path / "scores"
    original_bytes = source.read_bytes()

    first_result = to_sorted_tuples(consent_purge(spark, data_dir, str(target)))
    assert first_result == [("first", "202401", 1, 1, 0), ("first", "202406", 1, 1, 2)]
    data_files = list_data_files(target)
    assert to_sorted_tuples(
        spark.read.parquet(*map(str, data_files)), "customer_id"
    ) == [(1,), (1,)]
    second_result = to_sorted_tuples(consent_purge(spark, data_dir, str(target)))
    assert second_result == [("first", "202401", 0, 0, 0), ("first", "202406", 0, 0, 2)]
    assert list_data_files(target) == data_files
    assert source.read_bytes() == original_bytes


def test_consent_purge_removes_files_left_by_interrupted_write(spark, tmp_path):
    def purge_all_except(*consenting_ids):
        attributes, scores = (
            [{"customer_id": customer_id} for customer_id in ids]
            for ids in (consenting_ids, (1, 2, 3))
        )
        data_dir = write_tables(
            tmp_path / "data", customer_attributes=attributes, score_history=scores
        )
        consent_purge(spark, data_dir, str(tmp_path / "scores"))

    with stops_at(PartitionedTable, "_apply"):
        purge_all_except(1, 2)
    purge_all_except(1)
    assert to_sorted_tuples(
        spark.read.parquet(*map(str, list_data_files(tmp_path / "scores"))),
        "customer_id",
    ) == [(1,)]


def test_campaign_lists_are_partitioned_by_model_and_month(spark, tiny_dir, tmp_path):
    partitions_df = (
        campaign_list(spark, tiny_dir, str(tmp_path))
        .select("model_name", "date_of_data")
        .distinct()
    )
    expected_dirs = {
        (f"model_name={model}", f"date_of_data={month}")
        for model, month in partitions_df.collect()
    }
    assert (
        expected_dirs
        and {path.parts[-3:-1] for path in list_data_files(tmp_path)} == expected_dirs
    )


def test_strict_fanout_check_raises_only_when_fanout_is_detected(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, card_transactions=[{}], cards=[{"business_code": "Z01"}] * 2
    )
    assert join_fanout_check(spark, data_dir, strict=True).isEmpty()
    write_tables(tmp_path, cards=[{"business_code": "Z01"}, {"business_code": None}])
    with pytest.raises(DataCheckError, match="card_type"):
        join_fanout_check(spark, data_dir, strict=True)
