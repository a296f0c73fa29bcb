-- The payment features of every status row with a valid month, beside its history.
WITH payment AS ${distinct_payments},
amounts AS (
    SELECT customer_id, cycle_start, 'single' AS block, payment_amount AS amount FROM payment
    UNION ALL
    SELECT customer_id, cycle_start, 'type 4', payment_amount FROM payment WHERE payment_type = '4'
    UNION ALL
    SELECT customer_id, cycle_start, 'daily', coalesce(sum(payment_amount), 0)
    FROM payment GROUP BY customer_id, cycle_start, paid_on),
stats AS (
    SELECT customer_id, cycle_start, block, count(amount) AS n, coalesce(sum(amount), 0)::DOUBLE AS total,
           max(amount)::DOUBLE AS top, min(amount)::DOUBLE AS low, avg(amount) AS mean,
           median(amount::DOUBLE) AS middle
    FROM amounts GROUP BY ALL),
span AS (
    SELECT customer_id, cycle_start, min(paid_on) AS first_paid, max(paid_on) AS last_paid
    FROM payment GROUP BY ALL),
standing AS (SELECT *, coalesce(left(pay_history_all, 1), '') AS code FROM ${dated_status})
SELECT s.customer_id, s.date_of_data, s.pay_history_all,
       (code IN ('A', 'M'))::INT AS is_on_time, (code IN ('B', 'X'))::INT AS is_late,
       (code BETWEEN '1' AND '9')::INT AS is_delinquent,
       (code IN ('A', 'B'))::INT AS is_transactor, (code IN ('M', 'X'))::INT AS is_revolver,
       a.n AS count_pmt, a.total AS sum_pmt_amt, a.top AS max_pmt_amt, a.low AS min_pmt_amt,
       a.mean AS avg_pmt_amt, a.middle AS md_pmt_amt,
       d.n AS count_pmt_daily, d.total AS sum_pmt_amt_daily, d.top AS max_pmt_amt_daily,
       d.low AS min_pmt_amt_daily, d.mean AS avg_pmt_amt_daily, d.middle AS md_pmt_amt_daily,
       t.n AS count_pmt_payment_type_4, t.total AS sum_pmt_amt_payment_type_4,
       t.top AS max_pmt_amt_payment_type_4, t.low AS min_pmt_amt_payment_type_4,
       t.mean AS avg_pmt_amt_payment_type_4, t.middle AS md_pmt_amt_payment_type_4,
       later.first_paid AS next_first_pmt_date, own.last_paid AS current_last_pmt_date,
       CASE WHEN code IN ('B', 'X') THEN (later.first_paid - (month_start + 9))::INT END AS no_day_pass_due,
       CASE WHEN code IN ('A', 'M') THEN (own.last_paid - (month_start + 9))::INT END AS no_day_bf_due
FROM standing s
LEFT JOIN stats a
    ON a.customer_id IS NOT DISTINCT FROM s.customer_id AND a.cycle_start = month_start AND a.block = 'single'
LEFT JOIN stats d
    ON d.customer_id IS NOT DISTINCT FROM s.customer_id AND d.cycle_start = month_start AND d.block = 'daily'
LEFT JOIN stats t
    ON t.customer_id IS NOT DISTINCT FROM s.customer_id AND t.cycle_start = month_start AND t.block = 'type 4'
LEFT JOIN span own ON own.customer_id IS NOT DISTINCT FROM s.customer_id AND own.cycle_start = month_start
LEFT JOIN span later
    ON later.customer_id IS NOT DISTINCT FROM s.customer_id
    AND later.cycle_start = month_start + INTERVAL 1 MONTH
