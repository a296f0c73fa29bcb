"""Monthly payment state per customer."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardmill.functions.codes import OTHER_GROUP, PAYMENT_STATES
from cardmill.operators.filters import drop_missing
from cardmill.sources.scans import scan_period


def compute_monthly_states(status: DataFrame) -> DataFrame:
    """Return one `state` per non-null customer and `month`: the latest payment history character, or 'other'.

    The first character is the latest. If a month has several histories, the greatest first character is used,
    which is equivalent to taking the lexicographically greatest history.
    """
    valid_df = scan_period(drop_missing(status, "customer_id"), "period_no")
    # Comparing code points keeps this a hash aggregation; max over a string column would require a sort.
    latest_code_point = F.max(F.ascii("pay_history_all"))
    state = F.when(
        latest_code_point.isin(*map(ord, PAYMENT_STATES)), F.char(latest_code_point)
    ).otherwise(OTHER_GROUP)
    return valid_df.groupBy("customer_id", "month").agg(state.alias("state"))


def with_next_state(states: DataFrame) -> DataFrame:
    """Add `next_state`, the state in the next calendar month, or null if the customer has no row for that month."""
    customer_window = Window.partitionBy("customer_id").orderBy("month")
    is_consecutive = F.lead("month").over(customer_window) == F.col("month") + 1
    return states.withColumn(
        "next_state", F.when(is_consecutive, F.lead("state").over(customer_window))
    )
