WITH cell AS (
    SELECT customer_id, date_of_data, feature,
           (count(*) FILTER (x IS NULL) OVER (PARTITION BY customer_id, date_of_data))::INT AS n_missing,
           coalesce(x, avg(x) FILTER (in_cohort) OVER (PARTITION BY feature)) AS filled
    FROM ${input_values}),
wide AS (
    PIVOT cell
    ON feature IN (
        'sum_amt_per_month', 'sum_amt_per_month_m1_m3', 'sum_amt_per_month_m4_m6',
        'max_amt_per_month_m4_m6', 'count_spending_per_month_m1_m6', 'min_amt_per_txn_sub_prod_type_cd',
        'min_amt_per_txn_sub_prod_type_cd_m1_m3', 'min_amt_per_txn_sub_prod_type_cd_m1_m6',
        'sum_ol_amt_per_month_merchant_group_wellness', 'count_on_time_pmt_m1_m6',
        'count_revolver_pmt_m1_m6', 'count_pmt_m1_m3', 'max_pmt_amt_per_pmt_m1_m3',
        'avg_pmt_amt_mthly_m1_m3', 'avg_no_day_bf_due', 'min_no_day_bf_due_m1_m3', 'limit_cr',
        'avg_limit_cr_m1_m3', 'avg_limit_cr_m1_m6', 'min_limit_cr_m1_m3', 'max_limit_cr_m4_m6',
        'days_from_last_sys_inc_limit_date', 'days_from_last_sys_inc_limit_date_m4_m6',
        'days_from_last_salary_update', 'total_current_point')
    USING max(filled))
SELECT * EXCLUDE (n_missing), n_missing FROM wide
