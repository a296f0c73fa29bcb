SELECT date_of_data, merchant_group,
       (row_number() OVER (market ORDER BY total_amount DESC, customer_id))::INT AS spend_rank,
       customer_id, n_purchases, total_amount,
       total_amount::DOUBLE / nullif(sum(total_amount) OVER market, 0)::DOUBLE AS spend_share
FROM (SELECT date_of_data, merchant_group, customer_id, count(*) AS n_purchases,
             sum(amount)::DECIMAL(28, 2) AS total_amount
      FROM ${purchases} WHERE customer_id IS NOT NULL GROUP BY ALL)
WINDOW market AS (PARTITION BY date_of_data, merchant_group)
QUALIFY spend_rank <= 10
