"""Tests for the command-line interface."""

import pytest

from cardmill.cli import build_parser, main
from cardmill.registry import discover_jobs
from tests.samples import utc


def parsed(*args):
    return build_parser().parse_args(args)


def test_help_lists_all_jobs():
    help_tokens = build_parser().format_help().split()
    assert set(discover_jobs()) <= set(help_tokens)


def test_rejects_unknown_job():
    with pytest.raises(SystemExit):
        parsed("weather", "data")


def test_runs_job_and_writes_output(spark, tiny_dir, tmp_path):
    main(["top_spenders", tiny_dir, "--top", "2", "--output", str(tmp_path / "top")])
    assert {
        row.spend_rank for row in spark.read.parquet(str(tmp_path / "top")).collect()
    } == {1, 2}
