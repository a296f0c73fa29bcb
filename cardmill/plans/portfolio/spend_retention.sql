WITH active AS (
    SELECT customer_id, month_start, sum(amount) AS spend
    FROM ${purchases} WHERE customer_id IS NOT NULL GROUP BY ALL),
joined AS (
    SELECT customer_id, min(month_start) AS cohort, count(*) OVER (PARTITION BY min(month_start)) AS cohort_size
    FROM active GROUP BY customer_id)
SELECT strftime(cohort, '%Y%m') AS cohort_month, datediff('month', cohort, a.month_start)::INT AS months_since,
       cohort_size, count(*) AS n_active,
       count(*) FILTER (a.month_start > cohort AND previous.customer_id IS NULL) AS n_returning,
       count(*) / max(cohort_size) AS retention, sum(a.spend)::DECIMAL(28, 2) AS total_amount
FROM active a
JOIN joined USING (customer_id)
LEFT JOIN active previous
    ON previous.customer_id = a.customer_id AND previous.month_start = a.month_start - INTERVAL 1 MONTH
GROUP BY ALL
