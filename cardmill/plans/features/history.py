"""Trailing spend and recency features, computed as of each month end."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardmill.functions.dates import days_to_month_end
from cardmill.functions.sql_text import named_columns
from cardmill.months import Months, MonthSpec
from cardmill.operators.columns import select_by_name, stamp_month
from cardmill.operators.joins import union_by_name
from cardmill.operators.limit_stats import filter_limit_increases
from cardmill.operators.trailing import (
    HISTORY_MONTHS,
    TrailingAggregate,
    add_trailing_features,
    add_missing_months,
)
from cardmill.operators.transactions import aggregate_monthly_spend
from cardmill.plans.features.publishing import FEATURE_KEY
from cardmill.plans.ledger.cleaning import read_purchases
from cardmill.sources.scans import scan_month, scan_period
from cardmill.sources.tables import read_tables

EVENT_KINDS = ("purchase", "online_purchase", "payment", "limit_increase", "promo")


def trailing_spend_features(
    spark: SparkSession,
    data_dir: str,
    months: MonthSpec = "202301-202412",
    ledger: str | None = None,
) -> DataFrame:
    """Aggregate each customer's monthly spend over trailing months 1-3, 4-6 and 1-6.

    Customers still get a row for five months after their last purchase. Months without purchases are excluded
    from the window aggregates rather than counted as zero.
    """
    months = Months.of(months)
    spend_df = aggregate_monthly_spend(
        read_purchases(spark, data_dir, ledger, months.widened(before=HISTORY_MONTHS))
    )
    features = {}
    for window in ("m1_m3", "m4_m6", "m1_m6"):
        features[f"active_months_{window}"] = TrailingAggregate(
            "count", "spend", window
        )
        for function in ("sum", "avg", "min", "max"):
            features[f"{function}_spend_{window}"] = TrailingAggregate(
                function, "spend", window
            )
    features_df = add_trailing_features(
        add_missing_months(spend_df.withColumn("spend", F.col("spend").cast("double"))),
        features,
    )
    count_casts = {
        name: F.col(name).cast("int")
        for name in select_by_name(features, contains="active_months")
    }
    return stamp_month(
        features_df.withColumns(count_casts).filter(
            F.col("month").isin(*months.indices)
        )
    )


def days_since_events(
    spark: SparkSession, data_dir: str, ledger: str | None = None
) -> DataFrame:
    """Compute days since the last purchase, payment, limit increase and promotion for each customer-month.

    Days are counted to the last day of the month, and events after that day are ignored.
    """
    attributes, payments, limit_changes, responses = read_tables(
        spark,
        data_dir,
        "customer_attributes",
        "payments",
        "limit_changes",
        "promo_responses",
    )
    latest_event_dfs = [
        _get_latest_event_dates(
            read_purchases(spark, data_dir, ledger),
            purchase="sales_date",
            online_purchase="IF(is_online, sales_date, NULL)",
        ),
        _get_latest_event_dates(
            scan_month(payments.filter("payment_amount > 0"), "payment_date"),
            payment="payment_date",
        ),
        _get_latest_event_dates(
            filter_limit_increases(limit_changes), limit_increase="input_date"
        ),
        _get_latest_event_dates(scan_month(responses, "sent_date"), promo="sent_date"),
    ]
    spine_df = scan_period(attributes, "date_of_data").select(
        *FEATURE_KEY, "date_of_data"
    )
    cumulative_window = Window.partitionBy("customer_id").orderBy("month")
    recency_exprs = {
        f"days_from_last_{kind}": days_to_month_end(F.max(kind).over(cumulative_window))
        for kind in EVENT_KINDS
    }
    recency_df = union_by_name([spine_df, *latest_event_dfs]).select(
        "customer_id", "date_of_data", *named_columns(**recency_exprs)
    )
    return recency_df.filter("date_of_data IS NOT NULL")


def _get_latest_event_dates(events: DataFrame, **date_exprs: str) -> DataFrame:
    return events.groupBy(*FEATURE_KEY).agg(
        *named_columns(**{kind: f"max({expr})" for kind, expr in date_exprs.items()})
    )
