WITH payment AS (
    SELECT * FROM ${payment_features}
    QUALIFY 1 = row_number() OVER (
        PARTITION BY customer_id, date_of_data ORDER BY pay_history_all DESC NULLS LAST)),
lookback AS (
    SELECT * RENAME (date_of_data AS own_month), (month_start - to_months((m - 1)::INT))::DATE AS seen_start
    FROM ${dated_attributes}, generate_series(1, 6) ages(m)),
seen AS (
    SELECT *, last_day(seen_start) - last_incre_limit_date AS days
    FROM (SELECT *, strftime(seen_start, '%Y%m') AS date_of_data FROM lookback)
    LEFT JOIN ${spending_features} USING (customer_id, date_of_data)
    LEFT JOIN payment USING (customer_id, date_of_data)
    LEFT JOIN ${account_features} USING (customer_id, date_of_data)
    LEFT JOIN ${digital_features} USING (customer_id, date_of_data))
SELECT customer_id, own_month AS date_of_data, card_type, consent_a, consent_b, is_increase, education,
       sum(sum_amt) FILTER (m = 1) AS sum_amt_per_month,
       sum(sum_amt) FILTER (m <= 3) AS sum_amt_per_month_m1_m3,
       sum(sum_amt) FILTER (m >= 4) AS sum_amt_per_month_m4_m6,
       max(sum_amt) FILTER (m >= 4) AS max_amt_per_month_m4_m6,
       sum(count_spending::DOUBLE) AS count_spending_per_month_m1_m6,
       min(min_amt_sub_prod_type_cd) FILTER (m = 1) AS min_amt_per_txn_sub_prod_type_cd,
       min(min_amt_sub_prod_type_cd) FILTER (m <= 3) AS min_amt_per_txn_sub_prod_type_cd_m1_m3,
       min(min_amt_sub_prod_type_cd) AS min_amt_per_txn_sub_prod_type_cd_m1_m6,
       sum(sum_ol_amt_merchant_group_wellness) FILTER (m = 1) AS sum_ol_amt_per_month_merchant_group_wellness,
       sum(is_on_time::DOUBLE) AS count_on_time_pmt_m1_m6,
       sum(is_revolver::DOUBLE) AS count_revolver_pmt_m1_m6,
       sum(count_pmt::DOUBLE) FILTER (m <= 3) AS count_pmt_m1_m3,
       max(max_pmt_amt) FILTER (m <= 3) AS max_pmt_amt_per_pmt_m1_m3,
       avg(sum_pmt_amt) FILTER (m <= 3) AS avg_pmt_amt_mthly_m1_m3,
       avg(no_day_bf_due) FILTER (m = 1) AS avg_no_day_bf_due,
       min(no_day_bf_due::DOUBLE) FILTER (m <= 3) AS min_no_day_bf_due_m1_m3,
       max(seen.limit_cr) FILTER (m = 1) AS limit_cr,
       avg(seen.limit_cr) FILTER (m <= 3) AS avg_limit_cr_m1_m3,
       avg(seen.limit_cr) AS avg_limit_cr_m1_m6,
       min(seen.limit_cr) FILTER (m <= 3) AS min_limit_cr_m1_m3,
       max(seen.limit_cr) FILTER (m >= 4) AS max_limit_cr_m4_m6,
       min(days::DOUBLE) FILTER (m = 1) AS days_from_last_sys_inc_limit_date,
       min(days::DOUBLE) FILTER (m >= 4) AS days_from_last_sys_inc_limit_date_m4_m6,
       CASE WHEN regexp_full_match(last_salary_update, '[0-9]{8}')
            THEN (last_day(month_start) - try_strptime(last_salary_update, '%Y%m%d')::DATE)::DOUBLE END
           AS days_from_last_salary_update,
       total_current_point::DOUBLE AS total_current_point
FROM seen
GROUP BY ALL
