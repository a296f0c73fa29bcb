WITH standing AS ${monthly_states},
delinquent AS (SELECT * FROM standing WHERE state BETWEEN '1' AND '9'),
opening AS (
    SELECT * FROM delinquent d
    WHERE NOT EXISTS (SELECT 1 FROM delinquent e
                      WHERE e.customer_id = d.customer_id AND e.month_start = d.month_start - INTERVAL 1 MONTH)),
spell AS (
    SELECT d.customer_id, o.month_start AS first_month, max(d.month_start) AS last_month,
           count(*)::INT AS n_months, max(d.state)::INT AS peak_level
    FROM delinquent d ASOF JOIN opening o ON o.customer_id = d.customer_id AND d.month_start >= o.month_start
    GROUP BY ALL)
SELECT customer_id, strftime(first_month, '%Y%m') AS start_month, strftime(last_month, '%Y%m') AS end_month,
       n_months, peak_level,
       EXISTS (SELECT 1 FROM standing x
               WHERE x.customer_id = s.customer_id AND x.month_start = last_month + INTERVAL 1 MONTH) AS cured,
       (SELECT coalesce(sum(payment_amount), 0) FROM ${distinct_payments} p
        WHERE p.customer_id = s.customer_id
          AND paid_on BETWEEN (first_month + 10) - INTERVAL 1 MONTH AND last_month + 9)::DECIMAL(28, 2)
           AS paid_amount
FROM spell s
