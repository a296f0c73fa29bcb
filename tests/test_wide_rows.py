"""Codegen methods for wide tables stay within the size limit, regardless of the caller's session config."""

import re

import pytest

from cardmill.months import Months
from cardmill.plans.features import publishing
from cardmill.plans.features.digital import DIGITAL
from cardmill.session import SETTINGS, create_wide_row_session
from cardmill.sources.sinks import write_monthly

HUGE_METHOD_LIMIT_KEY = "spark.sql.codegen.hugeMethodLimit"


@pytest.fixture
def untuned(spark):
    """Return a session with Spark's default method size limit and AQE off, so codegen is visible before execution."""
    session = spark.newSession()
    session.conf.set(HUGE_METHOD_LIMIT_KEY, "65535")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


def test_wide_table_codegen_respects_method_limit_in_untuned_session(
    untuned, tiny_dir, tmp_path, monkeypatch, capsys
):
    def explain_and_write(df, *args):
        df.explain("codegen")
        return write_monthly(df, *args)

    monkeypatch.setattr(publishing, "write_monthly", explain_and_write)
    stored_df = DIGITAL.store(untuned, tiny_dir, Months.of("202406"), str(tmp_path))
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) <= int(SETTINGS[HUGE_METHOD_LIMIT_KEY])
    assert stored_df.sparkSession is untuned


def test_wide_row_session_inherits_caller_config_without_modifying_it(untuned):
    untuned.conf.set("spark.cardmill.taskRows", "7")
    untuned.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    original_conf = untuned.conf.getAll
    session = create_wide_row_session(untuned)
    assert original_conf.items() <= session.conf.getAll.items()
    assert untuned.conf.getAll == original_conf
    assert create_wide_row_session(session) is session
