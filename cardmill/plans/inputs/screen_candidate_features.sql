WITH cohort AS (
    SELECT customer_id, month_start, is_increase FROM ${dated_attributes}
    WHERE date_of_data BETWEEN '202401' AND '202410' AND card_type = 'YC' AND consent_a = 1 AND consent_b = 1
      AND is_increase IN (0, 1)),
payment AS (
    SELECT * EXCLUDE (pay_history_all, no_day_pass_due) FROM ${payment_features}
    QUALIFY 1 = row_number() OVER (
        PARTITION BY customer_id, date_of_data ORDER BY pay_history_all DESC NULLS LAST)),
seen AS (
    SELECT customer_id, month_start, is_increase, m,
           COLUMNS(lambda name: name NOT IN ('customer_id', 'month_start', 'is_increase', 'm')
                   AND NOT regexp_matches(name, '(^|_)date(_|$)'))::DOUBLE
    FROM (
        SELECT *
        FROM (SELECT *, strftime(month_start - to_months((m - 1)::INT), '%Y%m') AS date_of_data
              FROM cohort, generate_series(1, 6) ages(m))
        LEFT JOIN ${spending_features} USING (customer_id, date_of_data)
        LEFT JOIN payment USING (customer_id, date_of_data)
        LEFT JOIN ${account_features} USING (customer_id, date_of_data)
        LEFT JOIN ${digital_features} USING (customer_id, date_of_data))),
-- One row without a label keeps every column in the result even if the cohort is empty.
cell AS (
    SELECT * FROM (SELECT * FROM seen UNION ALL BY NAME SELECT 1 AS m)
    UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(* EXCLUDE (customer_id, month_start, is_increase, m))))),
rolled AS (
    SELECT is_increase, column_name, window_name, max(x) AS "value", sum(x) AS "sum", avg(x) AS "avg",
           min(x) AS "min", max(x) AS "max"
    FROM cell
    JOIN (VALUES ('m1', 1, 1), ('m1_m3', 1, 3), ('m4_m6', 4, 6), ('m1_m6', 1, 6)) spans(window_name, newest, oldest)
        ON m BETWEEN newest AND oldest OR is_increase IS NULL
    GROUP BY customer_id, month_start, is_increase, column_name, window_name),
measured AS (
    SELECT column_name, window_name, statistic, count(x) AS n_values,
           avg(coalesce(x, 0)) FILTER (is_increase = 1) AS mean_positive,
           avg(coalesce(x, 0)) FILTER (is_increase = 0) AS mean_negative,
           round(nullif(corr(coalesce(x, 0), is_increase), 'NaN'::DOUBLE), 6) AS correlation
    FROM rolled UNPIVOT INCLUDE NULLS (x FOR statistic IN ("value", "sum", "avg", "min", "max"))
    WHERE (window_name = 'm1') = (statistic = 'value')
    GROUP BY ALL)
SELECT *, (row_number() OVER (
           ORDER BY abs(correlation) DESC NULLS LAST, column_name, window_name, statistic))::INT AS candidate_rank
FROM measured
