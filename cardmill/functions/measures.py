"""Row-level feature expressions derived from other columns."""

from typing import TypeVar

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardmill.functions.numbers import ColumnOrName, as_column, clip, safe_divide

# Clipping bounds for the available credit ratio.
AVAILABLE_RATIO_RANGE = (-1.1, 1.0)

Quartile = TypeVar("Quartile", float, Column)


def available_credit_ratio(available: ColumnOrName, limit: ColumnOrName) -> Column:
    """Return the clipped ratio of available credit to limit. A zero limit gives 0, or the lower bound if overdrawn."""
    available = as_column(available)
    limit = as_column(limit)
    low, high = AVAILABLE_RATIO_RANGE
    zero_limit_ratio = F.when(available < 0, low).when(available >= 0, 0.0)
    return F.when(limit == 0, zero_limit_ratio).otherwise(
        clip(safe_divide(available, limit), low, high)
    )


def days_from_due_date(
    flag: ColumnOrName, payment_date: ColumnOrName, due_date: Column
) -> Column:
    """Return the days from the due date to the payment date (negative if early), or null unless `flag` is 1."""
    return F.when(as_column(flag) == 1, F.datediff(payment_date, due_date))


def online_promo_share(
    web: ColumnOrName, mobile: ColumnOrName, call: ColumnOrName
) -> Column:
    """Return the share of promotion responses made by web or mobile, or null if all three counts are zero."""
    online = as_column(web) + as_column(mobile)
    return safe_divide(online, online + as_column(call))


def outlier_bounds(q1: Quartile, q3: Quartile) -> tuple[Quartile, Quartile]:
    """Return the Tukey fences, Q1 - 1.5 * IQR and Q3 + 1.5 * IQR. Decimal inputs stay exact."""
    margin = (q3 - q1) * 3 / 2
    return q1 - margin, q3 + margin
