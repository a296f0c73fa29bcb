"""Source table schemas, as mappings of column name to Spark type. All columns are nullable."""

MONEY_TYPE = "decimal(18,2)"

# Numeric features of the propensity model. m1 is the row's own month and m2 the previous month, so
# `_m4_m6` covers the fourth through sixth months; no suffix means m1.
NUMERIC_INPUTS = (
    "sum_amt_per_month",
    "sum_amt_per_month_m1_m3",
    "sum_amt_per_month_m4_m6",
    "max_amt_per_month_m4_m6",
    "count_spending_per_month_m1_m6",
    "min_amt_per_txn_sub_prod_type_cd",
    "min_amt_per_txn_sub_prod_type_cd_m1_m3",
    "min_amt_per_txn_sub_prod_type_cd_m1_m6",
    "sum_ol_amt_per_month_merchant_group_wellness",
    "count_on_time_pmt_m1_m6",
    "count_revolver_pmt_m1_m6",
    "count_pmt_m1_m3",
    "max_pmt_amt_per_pmt_m1_m3",
    "avg_pmt_amt_mthly_m1_m3",
    "avg_no_day_bf_due",
    "min_no_day_bf_due_m1_m3",
    "limit_cr",
    "avg_limit_cr_m1_m3",
    "avg_limit_cr_m1_m6",
    "min_limit_cr_m1_m3",
    "max_limit_cr_m4_m6",
    "days_from_last_sys_inc_limit_date",
    "days_from_last_sys_inc_limit_date_m4_m6",
    "days_from_last_salary_update",
    "total_current_point",
)

SCHEMAS: dict[str, dict[str, str]] = {
    "card_transactions": {
        "customer_id": "bigint",
        "card_no": "bigint",
        "period_no": "int",
        "ref_no": "bigint",
        "sales_date": "int",
        "sale_time": "int",
        "amount": MONEY_TYPE,
        "send_status": "int",
        "delete_flag": "string",
        "reverse_adj": "string",
        "sub_prod_type": "string",
        "merchant_code": "string",
        "online_flag": "string",
        "loaded_at": "timestamp",
    },
    "cards": {
        "customer_id": "bigint",
        "card_no": "bigint",
        "business_code": "string",
        "expire_date": "string",
        "limit_cash": MONEY_TYPE,
        "limit_shop": MONEY_TYPE,
        "last_incre_limit_date": "string",
        "last_reduce_limit_date": "string",
    },
    "card_snapshots": {
        "period_no": "string",
        "customer_id": "bigint",
        "card_no": "bigint",
        "available_cr_limit": MONEY_TYPE,
        "limit_cr": MONEY_TYPE,
    },
    "payments": {
        "customer_id": "bigint",
        "id_payment_seq_no": "bigint",
        "payment_date": "int",
        "input_date": "int",
        "input_time": "string",
        "payment_amount": MONEY_TYPE,
        "payment_type": "string",
        "pending_flag": "string",
        "counter_no": "string",
    },
    "payment_status": {
        "customer_id": "bigint",
        "period_no": "string",
        "pay_history_all": "string",
    },
    "limit_changes": {
        "customer_id": "bigint",
        "card_no": "bigint",
        "input_date": "string",
        "log_type": "string",
        "limit_amount_from": MONEY_TYPE,
        "limit_amount_to": MONEY_TYPE,
        "remark1": "string",
    },
    "promo_responses": {
        "customer_id": "bigint",
        "agreement_no": "bigint",
        "keyword": "string",
        "sent_date": "int",
        "sent_time": "string",
        "channel": "string",
    },
    "customer_attributes": {
        "customer_id": "bigint",
        "date_of_data": "string",
        "card_type": "string",
        "consent_a": "int",
        "consent_b": "int",
        "education": "int",
        "total_current_point": "int",
        "last_salary_update": "string",
        "is_increase": "int",
    },
    "model_inputs": {
        "customer_id": "bigint",
        "date_of_data": "string",
        "card_type": "string",
        "consent_a": "int",
        "consent_b": "int",
        "is_increase": "int",
        "education": "int",
        **dict.fromkeys(NUMERIC_INPUTS, "double"),
    },
    "score_history": {
        "customer_id": "bigint",
        "date_of_data": "string",
        "model_name": "string",
        "score": "double",
        "is_increase": "int",
        "sample_weight": "double",
        "scored_at": "timestamp",
    },
    "limit_trial": {
        "customer_id": "bigint",
        "arm": "string",
        "spend_after": MONEY_TYPE,
    },
}


def get_schema_ddl(table_name: str) -> str:
    """Return the table's declared schema as a DDL string for Spark readers."""
    return ", ".join(
        f"{column} {dtype}" for column, dtype in SCHEMAS[table_name].items()
    )
