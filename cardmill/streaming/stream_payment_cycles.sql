SELECT customer_id, strftime(cycle_start, '%Y%m') AS date_of_data, count(payment_amount) AS count_pmt,
       coalesce(sum(payment_amount), 0)::DOUBLE AS sum_pmt_amt, max(payment_amount)::DOUBLE AS max_pmt_amt,
       count(DISTINCT paid_on) AS count_pmt_daily, max(paid_on) AS current_last_pmt_date
FROM ${distinct_payments}
GROUP BY ALL
