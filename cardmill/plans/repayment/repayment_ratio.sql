WITH billed AS (
    SELECT customer_id, (month_start + INTERVAL 1 MONTH)::DATE AS cycle_start, sum(amount) AS owed
    FROM ${purchases} GROUP BY ALL),
paid AS (SELECT customer_id, cycle_start, sum(payment_amount) AS repaid FROM ${distinct_payments} GROUP BY ALL)
SELECT *, paid_amount::DOUBLE / nullif(billed_amount, 0)::DOUBLE AS paid_ratio,
       (sum(billed_amount - paid_amount) OVER (PARTITION BY customer_id ORDER BY date_of_data))::DECIMAL(28, 2)
           AS running_gap
FROM (SELECT customer_id, strftime(cycle_start, '%Y%m') AS date_of_data,
             coalesce(owed, 0)::DECIMAL(28, 2) AS billed_amount, coalesce(repaid, 0)::DECIMAL(28, 2) AS paid_amount
      FROM billed FULL JOIN paid USING (customer_id, cycle_start)
      WHERE customer_id IS NOT NULL)
