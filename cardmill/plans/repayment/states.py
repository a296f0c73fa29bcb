"""Payment state transitions: roll rates, delinquency forecasts and delinquency spells."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardmill.functions.codes import DELINQUENT_STATES, OTHER_GROUP, PAYMENT_STATES
from cardmill.functions.dates import DUE_DAY, format_month
from cardmill.functions.numbers import sum_money, safe_divide
from cardmill.functions.sql_text import named_columns
from cardmill.months import to_index
from cardmill.operators.columns import stamp_month
from cardmill.operators.payment_states import compute_monthly_states, with_next_state
from cardmill.operators.payment_stats import sum_payments_per_cycle
from cardmill.sources.scans import scan_billing_window
from cardmill.sources.tables import read_table, read_tables, create_local_df

STATES = (*PAYMENT_STATES, OTHER_GROUP)


def payment_roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month transition counts and rates between payment states.

    A customer with no status in the next calendar month transitions to 'absent'.
    """
    states_df = with_next_state(
        compute_monthly_states(read_table(spark, data_dir, "payment_status"))
    )
    transition_cols = named_columns(
        from_state="state", to_state="coalesce(next_state, 'absent')"
    )
    transitions_df = states_df.groupBy("month", *transition_cols).agg(
        *named_columns(n_customers="count(*)")
    )
    from_state_total = F.sum("n_customers").over(
        Window.partitionBy("month", "from_state")
    )
    return stamp_month(
        transitions_df.withColumn("share", safe_divide("n_customers", from_state_total))
    )


def delinquency_forecast(
    spark: SparkSession, data_dir: str, last_month: str = "202412", horizon: int = 12
) -> DataFrame:
    """Forecast the distribution of payment states up to `horizon` months ahead from the observed roll rates.

    Spark aggregates the history up to `last_month` into transition counts between the 14 states, and the
    Markov chain then runs on the driver. A state with no observed transitions from it is treated as absorbing.
    """
    is_last_month = F.col("month") == to_index(last_month)
    status_df = read_table(spark, data_dir, "payment_status").filter(
        F.col("period_no") <= last_month
    )
    by_transition = with_next_state(compute_monthly_states(status_df)).groupBy(
        "state", "next_state"
    )
    initial_counts = np.zeros(len(STATES))
    transition_counts = np.zeros((len(STATES), len(STATES)))
    for row in by_transition.agg(
        *named_columns(n="count(*)", n_now=F.count_if(is_last_month))
    ).collect():
        initial_counts[STATES.index(row.state)] += row.n_now
        if row.next_state is not None:
            transition_counts[STATES.index(row.state), STATES.index(row.next_state)] = (
                row.n
            )
    transition_counts += np.diag(transition_counts.sum(axis=1) == 0)
    transition_matrix = transition_counts / transition_counts.sum(axis=1, keepdims=True)
    forecast = [
        (months_ahead, state, expected_count)
        for months_ahead in range(horizon + 1)
        for state, expected_count in zip(
            STATES,
            initial_counts @ np.linalg.matrix_power(transition_matrix, months_ahead),
            strict=True,
        )
    ]
    return create_local_df(
        spark, forecast, "months_ahead int, state string, expected_customers double"
    )


def delinquency_spells(
    spark: SparkSession, data_dir: str, due_day: int = DUE_DAY
) -> DataFrame:
    """Find each spell of consecutive delinquent months, with its peak level, amount paid and outcome.

    A spell is `cured` if the customer has a status in the following month, and uncured if that status is missing.
    """
    status_df, payments_df = read_tables(spark, data_dir, "payment_status", "payments")
    delinquent_df = with_next_state(compute_monthly_states(status_df)).filter(
        F.col("state").isin(*DELINQUENT_STATES)
    )
    # Gaps and islands: month minus row number is constant within a spell, so it serves as the spell ID.
    row_number = F.row_number().over(Window.partitionBy("customer_id").orderBy("month"))
    paid_df = sum_payments_per_cycle(scan_billing_window(payments_df, due_day=due_day))
    spell_months_df = delinquent_df.withColumn("run", F.col("month") - row_number).join(
        paid_df, ["customer_id", "month"], "left"
    )
    spells_df = spell_months_df.groupBy("customer_id", "run").agg(
        *named_columns(
            start_month=format_month(F.min("month")),
            end_month=format_month(F.max("month")),
            n_months="int(count(*))",
            peak_level="max(int(state))",
            cured="every(next_state IS NOT NULL)",
            paid_amount=sum_money("paid_amount"),
        )
    )
    return spells_df.drop("run")
