"""Date and time parsing, month arithmetic and billing calendar expressions.

The parsers return null for invalid dates, months and times, and none of these expressions
depends on the session time zone. A `month` argument is a month index (see `cardmill.months`).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardmill.functions.numbers import ColumnOrName, as_column

DUE_DAY = 10
SECONDS_PER_DAY = 86_400


def packed_date(number: ColumnOrName) -> Column:
    """Parse an eight-digit yyyyMMdd integer as a date. Arithmetic is several times faster than string parsing."""
    number = as_column(number)
    year, month, day = _split_digit_fields(number)
    is_valid_day = (day >= 1) & (
        (day <= 28) | (day <= F.day(F.last_day(F.make_date(year, month, F.lit(1)))))
    )
    is_valid_month = number.between(10000101, 99991231) & month.between(1, 12)
    return F.when(is_valid_month, F.when(is_valid_day, F.make_date(year, month, day)))


def text_date(text: ColumnOrName) -> Column:
    """Parse a yyyyMMdd string of exactly eight digits as a date. The sentinel '0' ("never") becomes null."""
    text = as_column(text)
    iso_date = F.concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return F.when(text.rlike(r"\A(?!0000)[0-9]{8}\z"), iso_date.try_cast("date"))


def packed_time(number: ColumnOrName) -> Column:
    """Parse an HHmmss integer as seconds since midnight."""
    number = as_column(number)
    hour, minute, second = _split_digit_fields(number)
    is_valid = number.between(0, 235959) & (minute < 60) & (second < 60)
    return F.when(is_valid, hour * 3600 + minute * 60 + second)


def text_time(text: ColumnOrName) -> Column:
    """Parse an HHmmss string of exactly six digits as seconds since midnight."""
    text = as_column(text)
    return F.when(text.rlike(r"\A[0-9]{6}\z"), packed_time(text.try_cast("int")))


def to_timestamp_seconds(date: ColumnOrName, seconds_since_midnight: Column) -> Column:
    """Combine a date and a time of day into epoch seconds, without any time zone conversion."""
    return F.unix_date(date).cast("bigint") * SECONDS_PER_DAY + seconds_since_midnight


def parse_month(year_month: ColumnOrName) -> Column:
    """Parse a six-digit yyyyMM string or integer as a month index."""
    year_month = as_column(year_month)
    number = year_month.try_cast("int")
    is_valid = year_month.cast("string").rlike(r"\A[0-9]{4}(0[1-9]|1[0-2])\z")
    return F.when(is_valid, _int_divide(number, 100) * 12 + number % 100 - 1)


def to_month_index(date: ColumnOrName) -> Column:
    """Return the month index of a date."""
    return F.year(date) * 12 + F.month(date) - 1


def utc_month_of(timestamp: ColumnOrName) -> Column:
    """Return the month index of a timestamp in UTC."""
    return to_month_index(
        F.date_from_unix_date(
            F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
        )
    )


def format_month(month: ColumnOrName = "month") -> Column:
    """Format a month index as a yyyyMM string."""
    month = as_column(month)
    text = (_int_divide(month, 12) * 100 + month % 12 + 1).cast("string")
    return F.when(month < 1000 * 12, F.lpad(text, 6, "0")).otherwise(text)


def month_end(month: ColumnOrName = "month") -> Column:
    """Return the last day of a month."""
    return F.last_day(_make_date_in_month(month, 1))


def days_to_month_end(date: ColumnOrName, month: ColumnOrName = "month") -> Column:
    """Return the number of days from `date` to the last day of `month`."""
    return F.datediff(month_end(month), date)


def due_date(month: ColumnOrName = "month", due_day: int = DUE_DAY) -> Column:
    """Return the due date of the month's bill."""
    return _make_date_in_month(month, _validate_due_day(due_day))


def billing_period(date: ColumnOrName, due_day: int = DUE_DAY) -> Column:
    """Return a payment's billing month: the same month if paid on or before the due day, otherwise the next."""
    return to_month_index(date) + (F.day(date) > _validate_due_day(due_day)).cast("int")


def _int_divide(number: Column, divisor: int) -> Column:
    return (number / divisor).cast("int")


def _split_digit_fields(number: Column) -> tuple[Column, Column, Column]:
    """Split a yyyyMMdd or HHmmss integer into its three fields."""
    return _int_divide(number, 10_000), _int_divide(number, 100) % 100, number % 100


def _make_date_in_month(month: ColumnOrName, day: int) -> Column:
    month = as_column(month)
    return F.make_date(_int_divide(month, 12), F.pmod(month, 12) + 1, F.lit(day))


def _validate_due_day(due_day: int) -> int:
    if not 1 <= due_day <= 28:
        raise ValueError(
            f"The due day must exist in every month (1 to 28), not {due_day}"
        )
    return due_day
