WITH touch AS (
    SELECT customer_id, try_strptime(sent_date || sent_time, '%Y%m%d%H%M%S') AS touched_at,
           CASE WHEN bool_or(channel IN ('W', 'w')) THEN 'web' WHEN bool_or(channel IN ('M', 'm')) THEN 'mobile'
                WHEN bool_or(channel IN ('C', 'c')) THEN 'call' ELSE 'other' END AS channel_name
    FROM ${dated_responses}
    WHERE customer_id IS NOT NULL AND regexp_full_match(sent_time, '([01][0-9]|2[0-3])[0-5][0-9][0-5][0-9]')
    GROUP BY ALL),
purchase AS (
    SELECT customer_id, amount, try_strptime(sales_date || clock, '%Y-%m-%d%H%M%S') AS bought_at
    FROM (SELECT *, printf('%06d', sale_time) AS clock FROM ${purchases} WHERE is_online)
    WHERE regexp_full_match(clock, '([01][0-9]|2[0-3])[0-5][0-9][0-5][0-9]')),
credit AS (
    SELECT t.customer_id, touched_at, count(*) AS n, sum(amount) AS amount
    FROM purchase p ASOF JOIN touch t ON p.customer_id = t.customer_id AND bought_at >= touched_at
    WHERE bought_at <= touched_at + INTERVAL 168 HOUR
    GROUP BY ALL)
SELECT strftime(touched_at, '%Y%m') AS date_of_data, channel_name, count(*) AS n_touches, count(n) AS n_converted,
       coalesce(sum(n), 0)::BIGINT AS n_purchases, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS total_amount
FROM touch LEFT JOIN credit USING (customer_id, touched_at)
GROUP BY ALL
