"""Monthly status timelines parsed from payment history strings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmill.functions.codes import NO_BILL_STATE, PAYMENT_STATES
from cardmill.functions.dates import format_month
from cardmill.functions.sql_text import named_columns
from cardmill.operators.columns import stamp_month
from cardmill.operators.filters import drop_missing
from cardmill.operators.skew import apply_per_key
from cardmill.sources.scans import scan_period
from cardmill.sources.tables import read_table

_ASCII_CODES = 128


def pay_history_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode payment history strings into one status per customer and month, flagging revised statuses.

    Each string has one character per month, going back from its reporting period, so months with no source
    row are recovered too. The most recently reported status for a month takes precedence.
    """
    status_df = drop_missing(
        read_table(spark, data_dir, "payment_status"), "customer_id"
    )
    histories = scan_period(status_df, "period_no").selectExpr(
        "customer_id", "pay_history_all", "month AS stated"
    )
    # Shuffle before exploding: the packed strings are much smaller than the exploded rows.
    return stamp_month(
        apply_per_key(histories, ["customer_id"], _build_status_timeline)
    )


def _build_status_timeline(histories: DataFrame) -> DataFrame:
    exploded_df = histories.select(
        "*", F.posexplode(F.split("pay_history_all", "")).alias("age", "character")
    )
    encoded_df = exploded_df.selectExpr(
        "*", "stated - age AS month", "ascii(character) AS code"
    )
    valid_df = encoded_df.filter(
        F.col("code").isin(*map(ord, PAYMENT_STATES + NO_BILL_STATE))
    )
    # Each period reports a given month at a different offset (`age`), so a bitmap of offsets counts distinct periods.
    bitmaps_df = valid_df.groupBy("customer_id", "month", F.expr("age div 64")).agg(
        *named_columns(
            ages="bit_or(shiftleft(1L, age % 64))",
            latest=f"max(stated * {_ASCII_CODES} + code)",
            highest="max(code)",
            lowest="min(code)",
        )
    )
    return bitmaps_df.groupBy("customer_id", "month").agg(
        *named_columns(
            status=f"char(max(latest) % {_ASCII_CODES})",
            stated_in=format_month(F.expr(f"int(max(latest) div {_ASCII_CODES})")),
            n_statements="sum(bit_count(ages))",
            revised="min(lowest) != max(highest)",
        )
    )
