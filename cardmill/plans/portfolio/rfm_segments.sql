WITH purchase AS (
    SELECT * FROM ${purchases} WHERE customer_id IS NOT NULL AND sales_date <= DATE '2024-12-31'),
buyer AS (
    SELECT customer_id, (DATE '2024-12-31' - max(sales_date))::INT AS recency_days, count(*) AS n_purchases,
           sum(amount)::DECIMAL(28, 2) AS total_amount
    FROM purchase GROUP BY ALL),
favourite AS (
    SELECT customer_id, first(merchant_group ORDER BY spend DESC, merchant_group) AS top_merchant_group
    FROM (SELECT customer_id, merchant_group, sum(amount) AS spend
          FROM purchase WHERE merchant_group <> 'other' GROUP BY ALL)
    GROUP BY ALL)
SELECT buyer.*,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY n_purchases) - 1) // count(*) OVER ())::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY total_amount) - 1) // count(*) OVER ())::INT AS m_score,
       top_merchant_group
FROM buyer LEFT JOIN favourite USING (customer_id)
