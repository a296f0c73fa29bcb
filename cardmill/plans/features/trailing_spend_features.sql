WITH monthly AS (
    SELECT customer_id, month_start, sum(amount)::DOUBLE AS x
    FROM ${purchases} WHERE customer_id IS NOT NULL GROUP BY ALL),
seen AS (
    SELECT customer_id, strftime(viewer, '%Y%m') AS date_of_data, x,
           datediff('month', month_start, viewer) + 1 AS m
    FROM monthly, generate_series(DATE '2023-01-01', DATE '2024-12-01', INTERVAL 1 MONTH) months(viewer))
SELECT customer_id, date_of_data, sum(x) FILTER (m = 1) AS spend,
       (count(*) FILTER (m <= 3))::INT AS active_months_m1_m3,
       sum(x) FILTER (m <= 3) AS sum_spend_m1_m3, avg(x) FILTER (m <= 3) AS avg_spend_m1_m3,
       min(x) FILTER (m <= 3) AS min_spend_m1_m3, max(x) FILTER (m <= 3) AS max_spend_m1_m3,
       (count(*) FILTER (m >= 4))::INT AS active_months_m4_m6,
       sum(x) FILTER (m >= 4) AS sum_spend_m4_m6, avg(x) FILTER (m >= 4) AS avg_spend_m4_m6,
       min(x) FILTER (m >= 4) AS min_spend_m4_m6, max(x) FILTER (m >= 4) AS max_spend_m4_m6,
       count(*)::INT AS active_months_m1_m6, sum(x) AS sum_spend_m1_m6, avg(x) AS avg_spend_m1_m6,
       min(x) AS min_spend_m1_m6, max(x) AS max_spend_m1_m6
FROM seen
WHERE m BETWEEN 1 AND 6
GROUP BY ALL
