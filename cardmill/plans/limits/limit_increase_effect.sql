WITH spend AS (
    SELECT customer_id, month_start, sum(amount) AS amount
    FROM ${purchases} WHERE customer_id IS NOT NULL GROUP BY ALL),
raised AS (
    SELECT customer_id, date_trunc('month', min(changed_on)) AS raised_in
    FROM ${dated_limit_changes} WHERE is_increase AND is_complete GROUP BY ALL),
around AS (
    SELECT customer_id, pivot_month,
           sum(amount) FILTER (datediff('month', month_start, pivot_month) BETWEEN 1 AND 3) AS earlier,
           coalesce(sum(amount) FILTER (datediff('month', pivot_month, month_start) BETWEEN 1 AND 3), 0) AS later
    FROM spend, generate_series(DATE '2023-03-01', DATE '2024-09-01', INTERVAL 1 MONTH) months(pivot_month)
    GROUP BY customer_id, pivot_month)
SELECT strftime(pivot_month, '%Y%m') AS date_of_data,
       CASE WHEN raised_in = pivot_month THEN 'increased' ELSE 'comparison' END AS customer_group,
       count(*) AS n_customers, avg(earlier) AS mean_before, avg(later) AS mean_after,
       median((later - earlier)::DOUBLE) AS median_change
FROM around LEFT JOIN raised USING (customer_id)
WHERE earlier IS NOT NULL
  AND (raised_in IS NULL OR raised_in = pivot_month OR raised_in > pivot_month + INTERVAL 3 MONTH)
GROUP BY ALL
