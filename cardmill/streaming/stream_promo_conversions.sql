SELECT customer_id, sent_on AS sent_date, min(sales_date) AS first_purchase_date, count(*) AS n_purchases,
       sum(amount)::DECIMAL(28, 2) AS total_amount
FROM (SELECT DISTINCT customer_id, sent_on FROM ${dated_responses})
JOIN (SELECT DISTINCT * EXCLUDE (period_no) FROM ${distinct_transactions} WHERE is_online AND amount > 0)
    USING (customer_id)
WHERE sales_date - sent_on BETWEEN 0 AND 7
GROUP BY ALL
