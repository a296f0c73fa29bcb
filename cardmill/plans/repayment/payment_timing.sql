SELECT date_of_data, timing, payer_type, count(*) AS n_rows, count(*) - count(days) AS n_without_payment,
       avg(days) AS mean_days, min(days) FILTER (2 * at_or_below >= n) AS median_days,
       min(days) FILTER (10 * at_or_below >= 9 * n) AS p90_days
FROM (SELECT *, count(days) OVER (peers ORDER BY days) AS at_or_below, count(days) OVER peers AS n
      FROM (SELECT date_of_data, CASE WHEN is_on_time = 1 THEN 'on_time' ELSE 'late' END AS timing,
                   CASE WHEN is_transactor = 1 THEN 'transactor' ELSE 'revolver' END AS payer_type,
                   CASE WHEN is_on_time = 1 THEN no_day_bf_due ELSE no_day_pass_due END AS days
            FROM ${payment_features} WHERE is_on_time = 1 OR is_late = 1)
      WINDOW peers AS (PARTITION BY date_of_data, timing, payer_type))
GROUP BY ALL
