"""Tests for the corpus pipeline, using synthetic documents with one injected case per stage. The credential is fake."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cardmill.sources.tables import create_local_df, get_table_path
from cardmill.workspace import materialize_as_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    replace_words,
    generate_text,
    with_conflicting_columns,
)

CORPUS_SCHEMA = "doc_id long, text string, lang string, source string"
ITEM = generate_text(-1, 30)
LONG = generate_text(-2, 40_000)


@pytest.fixture
def data_dir(spark, tmp_path):
    create_local_df(spark, [(1, ITEM)], "item_id long, text string").write.parquet(
        get_table_path(str(tmp_path), "benchmark")
    )
    return str(tmp_path)


def make_corpus_df(spark, rows):
    return create_local_df(spark, rows, CORPUS_SCHEMA).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def test_each_stage_removes_injected_cases_and_preserves_clean_documents(
    spark, data_dir
):
    clean_texts = {
        doc_id: generate_text(100 + doc_id, 80) for doc_id in range(100, 400)
    } | {10: LONG, None: generate_text(99, 80)}
    injected_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (11, replace_words(LONG, 3)),
        (10, LONG),
        (12, f"{generate_text(3, 50)} {ITEM} {generate_text(4, 50)}"),
    ]
    injected_rows += [(13, f"{generate_text(5, 50)} password: hunter2hunter2")]
    sources = ["big"] * 8 + ["small", None]
    rows = [
        (doc_id, text, None, sources[(doc_id or 0) % 10])
        for doc_id, text in [*clean_texts.items(), *injected_rows]
    ]
    docs = with_conflicting_columns(
        make_corpus_df(spark, rows),
        "kept",
        "fingerprint",
        "topic",
        "rate",
        "copy",
        "n_tokens",
    )

    remaining_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = stage(spark, docs, data_dir)
        assert result_df.dtypes == docs.dtypes
        docs = materialize_as_table(result_df)
        remaining_ids_by_stage.append(
            sorted(row.doc_id for row in docs.filter("doc_id < 100").collect())
        )
    assert remaining_ids_by_stage == [
        [10, 10, 11, 12, 13],
        [10, 12, 13],
        [10, 13],
        [10, 13],
    ]
    expected = clean_texts | {13: f"{generate_text(5, 50)} password: [SECRET]"}
    assert {row.doc_id: (row.text, row.n_chars) for row in docs.collect()} == {
        doc_id: (text, len(text)) for doc_id, text in expected.items()
    }

    mixed_rows = corpus_pipeline.mix(spark, docs, data_dir).collect()
    rates = {row.source: row.rate for row in mixed_rows}
    assert rates["big"] < 0.5 < 1 < rates["small"] and rates[None] > 1
    assert {row.doc_id for row in mixed_rows} < set(expected)


def test_empty_corpus_passes_through_all_stages(spark, data_dir):
    make_corpus_df(spark, []).write.parquet(get_table_path(data_dir, "documents"))
    assert corpus_pipeline.run(spark, data_dir).isEmpty()
