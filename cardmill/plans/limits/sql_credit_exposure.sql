SELECT date_of_data,
       CASE WHEN available_cr_limit IS NULL THEN 'unknown' WHEN limit_cr <= 0 THEN 'no_limit'
            WHEN available_cr_limit < 0 THEN 'over_limit'
            WHEN available_cr_limit < limit_cr - available_cr_limit THEN 'high_use' ELSE 'low_use' END AS band,
       count(*) AS n_customers, sum(limit_cr)::DECIMAL(28, 2) AS total_limit,
       sum(available_cr_limit)::DECIMAL(28, 2) AS total_available
FROM ${customer_limits}
WHERE date_of_data BETWEEN '202301' AND '202412'
GROUP BY ALL
