"""Check column expressions and month arithmetic against hand-computed cases."""

from datetime import date

import pytest

from cardmill.functions import codes, dates, measures
from cardmill.functions.sql_text import literal, quote_identifier
from cardmill.months import Months, format_month_end, to_index
from cardmill.sources.tables import create_local_df
from tests.samples import utc


def assert_maps_to_expected(spark, dtype, func, cases):
    rows = (
        create_local_df(spark, [(value,) for value in cases], f"x {dtype}")
        .select(func("x"))
        .collect()
    )
    assert dict(zip(cases, (row[0] for row in rows), strict=True)) == cases


def test_date_parsing_returns_null_for_invalid_dates(spark):
    invalid = [
        20230229,
        21000229,
        20240431,
        20241301,
        20240100,
        20240001,
        99999999,
        2024011,
        0,
        -20240101,
        None,
    ]
    cases = {
        20240229: date(2024, 2, 29),
        20231231: date(2023, 12, 31),
        **dict.fromkeys(invalid),
    }
    assert_maps_to_expected(spark, "int", dates.packed_date, cases)
    string_cases = {
        None if number is None else str(number): day for number, day in cases.items()
    }
    string_cases |= dict.fromkeys(
        ["", " 20240101", "20240101\n", "2024-1-1", "２０２４０１０１", "00000101"]
    )
    assert_maps_to_expected(spark, "string", dates.text_date, string_cases)


def test_time_parsing_returns_seconds_or_null(spark):
    cases = {
        0: 0,
        101: 61,
        235959: 86399,
        **dict.fromkeys([240000, 6000, 60, -1, None]),
    }
    assert_maps_to_expected(spark, "int", dates.packed_time, cases)
    assert_maps_to_expected(
        spark,
        "string",
        dates.text_time,
        {"000101": 61, **dict.fromkeys(["101", "+00101", "240000"])},
    )


def test_month_labels_round_trip_through_index(spark):
    cases = {label: label for label in ("202401", "202312", "099901")}
    cases |= dict.fromkeys(["202313", "202300", "20241", "202401 ", ""])
    assert_maps_to_expected(
        spark, "string", lambda x: dates.format_month(dates.parse_month(x)), cases
    )


def test_timestamp_maps_to_utc_month(strained_spark):
    cases = {
        utc(2024, 6, 30, 23, 59, 59): to_index("202406"),
        utc(1969, 12, 31, 23): to_index("196912"),
    }
    assert_maps_to_expected(strained_spark, "timestamp", dates.utc_month_of, cases)


def test_billing_period_ends_on_due_day(spark):
    cases = {
        date(2024, 6, 5): "202406",
        date(2024, 6, 6): "202407",
        date(2023, 12, 31): "202401",
    }
    assert_maps_to_expected(
        spark,
        "date",
        lambda x: dates.format_month(dates.billing_period(x, due_day=5)),
        cases,
    )


@pytest.mark.parametrize("due_day", [0, 29])
def test_due_day_must_exist_in_every_month(spark, due_day):
    with pytest.raises(ValueError, match="due day"):
        dates.due_date(due_day=due_day)


def test_days_to_month_end(spark):
    df = create_local_df(
        spark, [(date(2024, 2, 1), to_index("202402"))], "day date, month int"
    )
    assert df.select(dates.days_to_month_end("day")).first()[0] == 28


def test_merchant_group_compares_codes_as_strings_and_uses_first_match(spark):
    cases = {
        "4511": "transportation",
        "45": "transportation",
        "3299": "airline",
        "3300": "transportation",
    }
    cases |= {
        "5814": "restaurants",
        "5815": "leisure",
        "7997": "wellness",
        "5311": "fashion",
    }
    assert_maps_to_expected(
        spark,
        "string",
        codes.merchant_group,
        cases | dict.fromkeys(["9999", " 5812", None], "other"),
    )


def test_merchant_rules_can_be_reordered(spark):
    reversed_rules = codes.MERCHANT_RULES[::-1]
    assert_maps_to_expected(
        spark,
        "string",
        lambda x: codes.merchant_group(x, reversed_rules),
        {"4511": "airline"},
    )


def test_yc_card_type_requires_uppercase_z_prefix(spark):
    assert_maps_to_expected(
        spark,
        "string",
        codes.card_type,
        {"Z01": "YC", **dict.fromkeys(["z01", " Z01", None], "CR")},
    )


@pytest.mark.parametrize(
    ("history", "raised"),
    [
        ("MAA", {"is_on_time", "is_revolver"}),
        ("B", {"is_late", "is_transactor"}),
        ("3AA", {"is_delinquent"}),
    ]
    + [(unknown, set()) for unknown in ("0AA", "aA", "", None)],
)
def test_status_flags_use_latest_history_code(spark, history, raised):
    flags_df = create_local_df(spark, [(history,)], "x string").withColumns(
        codes.payment_status_flags("x")
    )
    assert flags_df.drop("x").first().asDict() == {
        flag: int(flag in raised) for flag in codes.STATUS_FLAGS
    }


def test_available_credit_ratio_is_clipped(spark):
    cases = {(50, 100): 0.5, (150, 100): 1, (-200, 100): -1.1, (5, 0): 0, (-5, 0): -1.1}
    cases |= dict.fromkeys([(None, 100), (None, 0)])
    ratio = measures.available_credit_ratio("x.unused", "x.granted")
    assert_maps_to_expected(
        spark, "struct<unused: int, granted: int>", lambda _: ratio, cases
    )


@pytest.mark.parametrize("value", ["it's", "back\\slash", 0.1 + 0.2, -1e-300, 7, None])
def test_literals_and_identifiers_round_trip_through_sql(spark, value):
    name = "odd `name`.x"
    assert spark.sql(
        f"SELECT {literal(value)} AS {quote_identifier(name)}"
    ).first().asDict() == {name: value}


def test_parses_month_ranges_and_lists():
    months = Months.of("202403,202311-202401")
    assert months.labels == ["202311", "202312", "202401", "202403"]
    assert not months.is_range
    assert months.widened(before=1) == Months.of(["202310-202403"])
    assert format_month_end(to_index("202402")) == "20240229"


@pytest.mark.parametrize("spec", ["202313", "2024-01", "202402-202401", "", "202401,"])
def test_rejects_malformed_month_spec(spec):
    with pytest.raises(ValueError, match="month"):
        Months.of(spec)
