SELECT p.card_no, date_of_data, count(*) AS n_purchases, count(*) - count(limit_amount) AS n_unknown_limit,
       count(*) FILTER (amount > limit_amount) AS n_over_limit,
       max(amount::DOUBLE / nullif(limit_amount, 0)::DOUBLE) FILTER (limit_amount > 0) AS max_limit_share
FROM ${purchases} p
LEFT JOIN ${limit_history} h
    ON h.card_no = p.card_no AND sales_date BETWEEN valid_from AND coalesce(valid_to, DATE 'infinity')
WHERE p.card_no IS NOT NULL
GROUP BY ALL
