SELECT coalesce(date_of_data, 'all') AS date_of_data, coalesce(merchant_group, 'all') AS merchant_group,
       coalesce(card_type, 'all') AS card_type, count(*) AS n_purchases,
       count(DISTINCT customer_id) AS n_customers, sum(amount)::DECIMAL(28, 2) AS total_amount,
       coalesce(sum(amount) FILTER (is_online), 0)::DOUBLE / nullif(sum(amount), 0)::DOUBLE AS online_share
FROM ${typed_purchases} p
GROUP BY CUBE (p.date_of_data, p.merchant_group, p.card_type)
HAVING count(*) > 0
