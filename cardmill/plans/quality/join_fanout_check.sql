SELECT 'card_type' AS check_name, card_no, NULL::BIGINT AS customer_id, NULL::VARCHAR AS date_of_data,
       2::BIGINT AS n_matches, count(*) AS n_base_rows, count(*) AS extra_rows
FROM card_transactions
WHERE card_no IN (SELECT card_no FROM ${card_types} GROUP BY card_no HAVING count(*) = 2)
GROUP BY card_no
UNION ALL
SELECT 'payment_status', NULL, a.customer_id, a.date_of_data, count(*), 1, count(*) - 1
FROM customer_attributes a
JOIN payment_status s ON s.customer_id = a.customer_id AND s.period_no = a.date_of_data
GROUP BY a.customer_id, a.date_of_data
HAVING count(*) > 1
