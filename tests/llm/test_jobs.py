"""Tests that run the LLM jobs on the sample corpus."""

import pytest

from cardmill.cli import main
from cardmill.llm import jobs
from cardmill.registry import discover_jobs
from cardmill.specs import get_sql_spec
from tests.compare import assert_same_rows
from tests.llm.corpus import run_corpus_sql


@pytest.mark.parametrize(
    "job", [jobs.repeated_passage_removal, jobs.url_verdicts, jobs.document_likelihoods]
)
def test_job_matches_sql_spec(spark, tiny_dir, job):
    assert_same_rows(job(spark, tiny_dir), run_corpus_sql(get_sql_spec(job), tiny_dir))


def test_cli_formats_all_conversations(spark, tiny_dir, tmp_path):
    output_path = str(tmp_path / "formatted")
    main(
        [
            "formatted_conversations",
            tiny_dir,
            "--part-turns",
            "4",
            "--output",
            output_path,
        ],
        discover_jobs(["cardmill.llm"]),
    )
    (n_turns,) = spark.read.parquet(output_path).selectExpr("sum(size(turns))").first()
    assert n_turns == jobs.read_corpus_table(spark, tiny_dir, "conversations").count()
