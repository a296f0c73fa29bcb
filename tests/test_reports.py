"""Edge case tests for the reports, using small synthetic inputs and hand-calculated expected results."""

import math
from datetime import date

import pytest

from cardmill.plans.features.history import days_since_events
from cardmill.plans.inputs.diagnostics import feature_drift
from cardmill.plans.ledger.cleaning import reversal_audit
from cardmill.plans.ledger.refunds import net_spend_monthly
from cardmill.plans.limits.effect import limit_increase_effect
from cardmill.plans.limits.history import (
    limit_at_purchase,
    limit_history,
    limit_reconciliation,
)
from cardmill.plans.portfolio.customers import rfm_segments, spend_retention
from cardmill.plans.portfolio.promotions import promo_attribution
from cardmill.plans.portfolio.spend import outlier_purchases
from cardmill.plans.repayment.payments import payment_timing, repayment_ratio
from cardmill.plans.repayment.states import delinquency_spells, payment_roll_rates
from cardmill.plans.repayment.timeline import pay_history_timeline
from cardmill.plans.scores.evaluation import gains_table
from cardmill.plans.steps.account import changes_once
from cardmill.plans.steps.payment import payment_stage_counts
from tests.compare import to_sorted_tuples
from tests.samples import write_tables


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that runs a job on the given tables and collects the selected columns (all by default)."""
    return lambda job, *columns, **tables: to_sorted_tuples(
        job(spark, write_tables(tmp_path, **tables)), *columns
    )


def table(columns, *rows, **common_values):
    return [
        dict(zip(columns.split(), row, strict=True), **common_values) for row in rows
    ]


def status(*rows):
    return table("customer_id period_no pay_history_all", *rows)


def make_payments(*rows):
    return table("payment_date payment_amount", *rows)


# Covers two changes on the same day, a later no-op change, and a decrease on the last day of a month.
LIMIT_CHANGES = table(
    "input_date limit_amount_to",
    ("20240110", 100),
    ("20240110", 200),
    ("20240201", 200),
    ("20240331", 50),
)


def test_refund_is_attributed_to_month_of_latest_purchase_as_of_refund_date(report):
    sales = [
        (1, 20240131, 100),
        (1, 20240205, -30),
        (1, 20240310, 10),
        (1, 20240310, -4),
        (2, 20240201, -7),
    ]
    assert report(
        net_spend_monthly,
        card_transactions=table("ref_no sales_date amount", *sales, (2, 20240302, 7)),
    ) == [
        (1, "202401", 100, 30, 0, 70),
        (1, "202402", 0, 0, 7, -7),
        (1, "202403", 17, 4, 0, 13),
    ]


def test_reversal_audit_classifies_outcomes(report):
    rows = [
        (1, 50, "0"),
        (1, -50, "3"),
        (2, 50, "0"),
        (2, -20, "3"),
        (3, -5, "3"),
        (4, None, "3"),
        (5, -9, "0"),
    ]
    result = report(
        reversal_audit,
        "ref_no",
        "outcome",
        "kept_amount",
        card_transactions=table("ref_no amount reverse_adj", *rows),
    )
    assert result == [
        (1, "cancelled", 0),
        (2, "partial", 50),
        (3, "unmatched", 0),
        (4, "cancelled", 0),
    ]


def test_attribution_window_is_168_hours_inclusive_from_send_time(report):
    sales = [
        (20240601, 115959, 1),
        (20240601, 120000, 2),
        (20240608, 120000, 4),
        (20240608, 120001, 8),
    ]
    assert report(
        promo_attribution,
        promo_responses=table(
            "channel", ["C"], ["m"], sent_date=20240601, sent_time="120000"
        ),
        card_transactions=table("sales_date sale_time amount", *sales, online_flag="Y"),
    ) == [("202406", "mobile", 1, 1, 2, 6)]


def test_tied_customers_get_same_rfm_scores(report):
    sales = [
        (1, 20241231, 10),
        (2, 20241231, 10),
        (3, 20241221, 99),
        (4, 20241201, 5),
        (4, 20250101, 500),
    ]
    columns = ("customer_id", "recency_days", "r_score", "f_score", "m_score")
    assert report(
        rfm_segments,
        *columns,
        card_transactions=table("customer_id sales_date amount", *sales)
    ) == [
        (1, 0, 3, 1, 2),
        (2, 0, 3, 1, 2),
        (3, 10, 2, 1, 4),
        (4, 30, 1, 1, 1),
    ]


def test_retention_counts_reactivation_after_inactive_month(report):
    sales = table(
        "customer_id sales_date",
        (1, 20231231),
        (2, 20231201),
        (1, 20240101),
        (2, 20240229),
        amount=5,
    )
    assert report(spend_retention, card_transactions=sales) == [
        ("202312", 0, 2, 2, 0, 1.0, 10),
        ("202312", 1, 2, 1, 0, 0.5, 5),
        ("202312", 2, 2, 1, 1, 0.5, 5),
    ]


def test_amount_equal_to_bound_is_not_outlier(report):
    sales = table("amount", [4], [20], [25], [30], [45])
    assert report(outlier_purchases, card_transactions=sales) == [
        ("other", "202406", 5, 45, 5, 1, 124, 125)
    ]


def test_tied_scores_share_decile(report):
    scores = table(
        "score is_increase",
        (0.9, 1),
        (0.5, 1),
        (0.5, 0),
        (0.1, 0),
        (math.nan, 1),
        (0.7, None),
    )
    result = report(
        gains_table, "decile", "n_rows", "lift", "captured_share", score_history=scores
    )
    assert result == [(1, 1, 2, 0.5), (3, 2, 1, 1), (8, 1, 0, 1)]


def test_feature_drift_assigns_boundary_value_to_lower_bin(report):
    baseline = table("limit_cr is_increase", (1.0, 0), (2.0, 1))
    inputs = baseline + table("limit_cr", [1.0], [math.nan], date_of_data="202411")
    result = report(
        feature_drift,
        "feature",
        "date_of_data",
        "missing_share",
        "psi",
        model_inputs=inputs,
    )
    expected_psi = pytest.approx(2 * 0.4999 * math.log(5000))
    assert [row[1:] for row in result if row[0] == "limit_cr"] == [
        ("202406", 0, 0),
        ("202411", 0.5, expected_psi),
    ]


def test_days_since_events_are_computed_as_of_month_end(report):
    assert report(
        days_since_events,
        customer_attributes=[{"date_of_data": "202402"}],
        card_transactions=table(
            "sales_date online_flag", (20240229, "N"), (20240301, "Y"), amount=1
        ),
        payments=make_payments((20230228, 5), (20240220, 0)),
        limit_changes=LIMIT_CHANGES,
    ) == [(1, "202402", 0, None, 366, 28, None)]


def test_roll_rates_deduplicate_by_max_history_and_flag_missing_months(report):
    rows = status(
        (1, "202312", "A"),
        (1, "202312", "M"),
        (2, "202312", "M"),
        (1, "202401", "a"),
        (2, "202402", "1"),
    )
    assert report(payment_roll_rates, payment_status=rows) == [
        ("202312", "M", "absent", 1, 0.5),
        ("202312", "M", "other", 1, 0.5),
        ("202401", "other", "absent", 1, 1),
        ("202402", "1", "absent", 1, 1),
    ]


def test_missing_month_ends_delinquency_spell_as_uncured(report):
    assert report(
        delinquency_spells,
        payment_status=status(
            (1, "202401", "1"),
            (1, "202402", "2"),
            (1, "202404", "1"),
            (1, "202405", "A"),
        ),
        payments=make_payments(
            (20231210, 1), (20231211, 2), (20240210, 4), (20240210, 4), (20240211, 8)
        ),
    ) == [
        (1, "202401", "202402", 2, 2, False, 6),
        (1, "202404", "202404", 1, 1, True, 0),
    ]


def test_later_pay_history_overrides_earlier_status(report):
    rows = status((1, "202401", "1A"), (1, "202402", "?M"), (1, "202402", "😀B"))
    assert report(pay_history_timeline, payment_status=rows) == [
        (1, "202312", "A", "202401", 1, False),
        (1, "202401", "M", "202402", 2, True),
    ]


def test_payment_is_on_time_on_due_date_and_late_next_day(report):
    assert report(
        payment_timing,
        payment_status=status(
            (1, "202406", "A"),
            (2, "202406", "A"),
            (3, "202406", "A"),
            (4, "202406", "X"),
        ),
        payments=table(
            "customer_id payment_date",
            (1, 20240610),
            (2, 20240604),
            (3, 20240510),
            (4, 20240611),
        ),
    ) == [
        ("202406", "late", "revolver", 1, 0, 1, 1, 1),
        ("202406", "on_time", "transactor", 3, 1, -3, -6, 0),
    ]


def test_repayment_ratio_includes_payments_through_due_date(report):
    assert report(
        repayment_ratio,
        card_transactions=[{"sales_date": 20240531, "amount": 200}],
        payments=make_payments((20240511, 30), (20240610, 20), (20240611, 170)),
    ) == [(1, "202406", 200, 50, 0.25, 150), (1, "202407", 0, 170, None, -20)]


def test_unchanged_limit_does_not_start_new_period(report):
    assert report(limit_history, limit_changes=LIMIT_CHANGES) == [
        (10, date(2024, 1, 10), date(2024, 3, 30), 200, None),
        (10, date(2024, 3, 31), None, 50, 200),
    ]


def test_limit_is_effective_from_change_date(report):
    sales = table(
        "sales_date amount",
        (20240109, 999),
        (20240110, 200),
        (20240330, 100),
        (20240331, 100),
    )
    result = report(
        limit_at_purchase, card_transactions=sales, limit_changes=LIMIT_CHANGES
    )
    assert result == [(10, "202401", 2, 1, 0, 1), (10, "202403", 2, 0, 1, 2)]


def test_snapshots_are_reconciled_against_month_end_limit(report):
    snapshots = table(
        "period_no limit_cr",
        ("202309", 70),
        ("202312", 80),
        ("202402", 200),
        ("202403", 200),
    )
    assert report(
        limit_reconciliation, card_snapshots=snapshots, limit_changes=LIMIT_CHANGES
    ) == [
        (10, "202312", "unlogged_change", 80, None, 70),
        (10, "202403", "differs", 200, 50, 200),
    ]


def test_comparison_group_excludes_customers_with_increase_within_three_months(report):
    sales = [(customer_id, 20240301, 10) for customer_id in (1, 2, 3)] + [
        (1, 20240615, 999),
        (1, 20240930, 40),
    ]
    changes = table(
        "customer_id input_date",
        (1, "20240630"),
        (2, "20240930"),
        (3, "20241001"),
        limit_amount_to=5,
    )
    result = report(
        limit_increase_effect,
        card_transactions=table("customer_id sales_date amount", *sales),
        limit_changes=changes,
    )
    june_rows = [row[1:] for row in result if row[0] == "202406"]
    assert june_rows == [("comparison", 1, 10, 0, -10), ("increased", 1, 10, 40, 30)]


def test_limit_change_deduplication_keeps_null_amounts_and_invalid_dates(report):
    changes = table(
        "input_date limit_amount_to",
        ("20240110", 100),
        ("20240110", None),
        ("0", 5),
        ("0", 7),
    )
    assert report(
        changes_once, "input_date", "limit_amount_to", limit_changes=changes
    ) == [("0", 7), ("20240110", None)]


def test_stage_counts_include_empty_stages(report):
    assert report(payment_stage_counts) == [
        ("distinct", 0, 9),
        ("raw", 0, 9),
        ("validly dated", 0, 10),
    ]
