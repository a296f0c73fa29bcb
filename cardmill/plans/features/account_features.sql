-- The account features of the months from 2022 to 2025.
WITH latest AS (
    SELECT cards.*, strftime(month_start, '%Y%m') AS date_of_data
    FROM cards, generate_series(DATE '2022-01-01', DATE '2025-12-01', INTERVAL 1 MONTH) m(month_start)
    WHERE last_incre_limit_date <= strftime(last_day(month_start), '%Y%m%d')
      AND last_reduce_limit_date <= strftime(last_day(month_start), '%Y%m%d')
    QUALIFY 1 = row_number() OVER (
        PARTITION BY customer_id, month_start
        ORDER BY last_incre_limit_date DESC, card_no NULLS LAST, limit_cash DESC NULLS LAST,
                 limit_shop DESC NULLS LAST, last_reduce_limit_date DESC))
SELECT c.customer_id, c.date_of_data, limit_cash::DOUBLE AS limit_cash, limit_shop::DOUBLE AS limit_shop,
       CASE WHEN regexp_full_match(c.last_incre_limit_date, '[0-9]{8}')
            THEN try_strptime(c.last_incre_limit_date, '%Y%m%d')::DATE END AS last_incre_limit_date,
       CASE WHEN regexp_full_match(c.last_reduce_limit_date, '[0-9]{8}')
            THEN try_strptime(c.last_reduce_limit_date, '%Y%m%d')::DATE END AS last_reduce_limit_date,
       l.available_cr_limit::DOUBLE AS available_cr_limit, l.limit_cr::DOUBLE AS limit_cr,
       CASE WHEN l.available_cr_limit IS NULL THEN NULL
            WHEN l.limit_cr = 0 THEN CASE WHEN l.available_cr_limit < 0 THEN -1.1 ELSE 0 END
            ELSE least(greatest(l.available_cr_limit::DOUBLE / l.limit_cr::DOUBLE, -1.1), 1) END
           AS pct_available_cr_limit,
       x.* EXCLUDE (customer_id, date_of_data)
FROM latest c
LEFT JOIN ${customer_limits} l ON l.customer_id = c.customer_id AND l.date_of_data = c.date_of_data
LEFT JOIN ${limit_change_stats} x
    ON x.customer_id IS NOT DISTINCT FROM c.customer_id AND x.date_of_data = c.date_of_data
