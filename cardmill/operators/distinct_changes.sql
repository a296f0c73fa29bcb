SELECT * FROM ${dated_limit_changes}
QUALIFY is_complete AND 1 = row_number() OVER (
    PARTITION BY customer_id, card_no, input_date, log_type
    ORDER BY limit_amount_to DESC NULLS FIRST, limit_amount_from DESC NULLS LAST)
