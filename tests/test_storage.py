"""Tests for reading source tables and for the idempotency and crash recovery of table writes."""

import shutil
import threading
from inspect import signature
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cardmill.concurrency import run_concurrently
from cardmill.errors import SchemaMismatchError
from cardmill.months import Months
from cardmill.plans.features.account import account_monthly
from cardmill.plans.features.payment import payment_monthly
from cardmill.plans.quality.sources import source_quality_report
from cardmill.sources.files import HadoopDirectory
from cardmill.sources.partitioned import BatchTable, PartitionedTable
from cardmill.sources.schemas import SCHEMAS
from cardmill.sources.sinks import write_monthly
from cardmill.sources.tables import read_table, create_local_df, query_source_tables
from cardmill.sources.versions import (
    get_latest_version,
    load_snapshot,
    save_snapshot,
    save_version,
)
from cardmill.streaming.loading import load_transactions
from cardmill.streaming.payments import stream_payment_cycles
from cardmill.workspace import get_shared_dir
from tests.compare import assert_same_rows, list_data_files, to_sorted_tuples
from tests.faults import stops_at
from tests.samples import make_arrow_table, append_data_file, write_tables


def make_monthly_df(spark, *rows):
    return create_local_df(spark, rows, "date_of_data string, key int")


@pytest.fixture
def table(spark, tmp_path):
    partitioned_table = PartitionedTable(spark, str(tmp_path))
    partitioned_table.replace(
        make_monthly_df(
            spark, ("202401", 1), ("202401", None), ("202402", 2), ("202403", 3)
        )
    )
    return partitioned_table


def test_missing_or_mistyped_column_raises_schema_mismatch(spark, tmp_path):
    cards = (
        make_arrow_table("cards", [{}])
        .drop_columns(["limit_shop"])
        .set_column(1, "card_no", pa.array(["10"]))
    )
    pq.write_table(cards, tmp_path / "cards.parquet")
    with pytest.raises(
        SchemaMismatchError,
        match="card_no should be bigint but is string.*limit_shop.*missing",
    ):
        read_table(spark, str(tmp_path), "cards")


def test_files_with_only_nulls_or_extreme_values_pass_schema_validation(
    spark, tmp_path
):
    for rows in (
        [dict.fromkeys(SCHEMAS["cards"])],
        [{"card_no": 1 - 2**63, "business_code": "\U0010ffff"}],
        [],
    ):
        append_data_file(tmp_path, "cards", rows)
    assert read_table(spark, str(tmp_path), "cards").count() == 2


def test_reads_month_partitioned_table_as_source(spark, tiny_dir, tmp_path):
    inputs_df = read_table(spark, tiny_dir, "model_inputs")
    write_monthly(inputs_df, str(tmp_path / "model_inputs.parquet"))
    assert_same_rows(read_table(spark, str(tmp_path), "model_inputs"), inputs_df)


def test_reads_source_tables_from_catalog(spark, tiny_dir):
    cards_df = read_table(spark, tiny_dir, "cards")
    spark.sql("CREATE DATABASE issuer")
    cards_df.write.saveAsTable("issuer.cards")
    cards_df.write.saveAsTable("issuer.payments")
    assert_same_rows(read_table(spark, "catalog:issuer", "cards"), cards_df)
    with pytest.raises(SchemaMismatchError):
        read_table(spark, "catalog:issuer", "payments")


def test_parameterized_query_prevents_sql_injection(spark, tmp_path):
    data_dir = write_tables(tmp_path, cards=[{"business_code": "Z01"}])
    query = "SELECT * FROM cards WHERE business_code = :code"
    assert query_source_tables(spark, data_dir, query, {"code": "Z01"}).count() == 1
    # Simulate a SQL injection attempt.
    assert (
        query_source_tables(spark, data_dir, query, {"code": "' OR '1' = '1"}).count()
        == 0
    )


def test_rerun_overwrites_requested_partitions_even_without_new_rows(
    spark, table, tmp_path
):
    untouched_files = list_data_files(tmp_path / "date_of_data=202403")
    written_df = write_monthly(
        make_monthly_df(spark, ("202401", 9)), str(tmp_path), Months.of("202401-202402")
    )
    assert to_sorted_tuples(written_df) == [("202401", 9)]
    assert to_sorted_tuples(table.read()) == [("202401", 9), ("202403", 3)]
    assert untouched_files < list_data_files(tmp_path)
    assert spark.read.parquet(str(tmp_path)).count() == 2


def test_append_preserves_existing_rows(spark, table, tmp_path):
    written_df = write_monthly(
        make_monthly_df(spark, ("202402", 2)),
        str(tmp_path),
        Months.of("202402"),
        "append",
    )
    assert to_sorted_tuples(written_df) == [("202402", 2)] * 2


def test_replace_keys_inserts_and_deletes_rows(spark, table):
    table.replace_keys(
        make_monthly_df(spark, ("202401", None), ("202402", 2), ("202404", 4)),
        make_monthly_df(spark, ("202404", 4)),
    )
    assert to_sorted_tuples(table.read()) == [
        ("202401", 1),
        ("202403", 3),
        ("202404", 4),
    ]


def test_supports_arbitrary_strings_as_partition_values(spark, tmp_path):
    rows = sorted(
        (value, 1) for value in ["", "007", "a/b=c%", "two words", "[x]*", "{y,z}", "é"]
    )
    partitioned_table = PartitionedTable(spark, str(tmp_path))
    for _ in range(2):
        partitioned_table.replace(make_monthly_df(spark, *rows))
    assert to_sorted_tuples(partitioned_table.read()) == rows
    assert to_sorted_tuples(partitioned_table.read(["", "[x]*"])) == [
        ("", 1),
        ("[x]*", 1),
    ]


def test_crash_before_partition_swap_preserves_existing_rows(spark, table):
    original_rows = to_sorted_tuples(table.read())
    with stops_at(HadoopDirectory, "write_json"):
        table.merge(make_monthly_df(spark, ("202402", 7)), lambda df: df)
    assert to_sorted_tuples(table.read()) == original_rows


def test_crash_during_partition_swap_causes_no_data_loss(spark, table, tmp_path):
    with stops_at(PartitionedTable, "_apply"):
        table.merge(make_monthly_df(spark, ("202402", 7)), lambda df: df)
    # Simulate the worst-case crash: the old partition is deleted but the new one has not been moved into place.
    shutil.rmtree(tmp_path / "date_of_data=202402")
    files_before_read = set(tmp_path.rglob("*"))
    assert to_sorted_tuples(table.read(["202402", "202403"])) == [
        ("202402", 2),
        ("202402", 7),
        ("202403", 3),
    ]
    assert set(tmp_path.rglob("*")) == files_before_read
    table.merge(make_monthly_df(spark, ("202403", 4)), lambda df: df)
    assert to_sorted_tuples(spark.read.parquet(str(tmp_path)), "key") == [
        (None,),
        (1,),
        (2,),
        (3,),
        (4,),
        (7,),
    ]
    table.replace(make_monthly_df(spark, ("202402", 8)), ["202402"])
    assert to_sorted_tuples(table.read(["202402"])) == [("202402", 8)]


def test_table_rejects_mismatched_schema(spark, table):
    with pytest.raises(SchemaMismatchError):
        table.replace(create_local_df(spark, [], "date_of_data string, key string"))


def test_does_not_overwrite_directory_with_unmanaged_files(spark, tmp_path):
    (tmp_path / "date_of_data=202401").mkdir()
    with pytest.raises(FileExistsError):
        write_monthly(make_monthly_df(spark, ("202401", 1)), str(tmp_path))


def test_batch_replay_is_idempotent(spark, tmp_path):
    batch_table = BatchTable(spark, str(tmp_path))
    for batch_id in (0, 1, 1):
        batch_table.add(make_monthly_df(spark, ("202401", batch_id)), batch_id)
    assert to_sorted_tuples(batch_table.read()) == [("202401", 0), ("202401", 1)]
    assert to_sorted_tuples(batch_table.read(batches=range(1))) == [("202401", 0)]


def test_uncommitted_version_is_not_loaded(spark, tmp_path):
    snapshot_dir = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        load_snapshot(spark, snapshot_dir)
    save_snapshot(spark.range(1), snapshot_dir)
    with stops_at(HadoopDirectory, "write_json"):
        save_snapshot(spark.range(2), snapshot_dir)
    assert load_snapshot(spark, snapshot_dir).count() == 1
    assert save_snapshot(spark.range(3), snapshot_dir).count() == 3


def test_concurrent_saves_create_distinct_versions(spark, tmp_path):
    path_assigned_barrier = threading.Barrier(2, timeout=60)

    def write(path):
        path_assigned_barrier.wait()
        Path(path).mkdir()

    paths = run_concurrently(
        spark, [lambda: save_version(spark, str(tmp_path), write)] * 2
    )
    assert len(set(paths)) == 2
    assert get_latest_version(spark, str(tmp_path)) in paths


def session_stub(master, configured_dir):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[0] if checkpoint_dirs else None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": configured_dir}
    )


def test_cluster_requires_shared_checkpoint_dir():
    assert get_shared_dir(session_stub("yarn", "hdfs:///shared")) == "hdfs:///shared"
    assert Path(get_shared_dir(session_stub("local[2]", None))).is_dir()
    for master in ("yarn", "local-cluster[3,2,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            get_shared_dir(session_stub(master, None))
