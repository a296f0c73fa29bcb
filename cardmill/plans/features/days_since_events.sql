WITH purchase AS ${purchases},
happened AS (
    SELECT customer_id, 'purchase' AS kind, sales_date AS happened_on FROM purchase
    UNION SELECT customer_id, 'online', sales_date FROM purchase WHERE is_online
    UNION SELECT customer_id, 'payment', paid_on FROM ${distinct_payments} WHERE payment_amount > 0
    UNION SELECT customer_id, 'increase', changed_on FROM ${dated_limit_changes} WHERE is_increase AND is_complete
    UNION SELECT customer_id, 'promo', sent_on FROM ${dated_responses}),
gap AS (
    SELECT a.customer_id, date_of_data, kind, (last_day(month_start) - happened_on)::INT AS days
    FROM ${dated_attributes} a
    LEFT JOIN happened h ON h.customer_id = a.customer_id AND happened_on <= last_day(month_start))
SELECT customer_id, date_of_data,
       min(days) FILTER (kind = 'purchase') AS days_from_last_purchase,
       min(days) FILTER (kind = 'online') AS days_from_last_online_purchase,
       min(days) FILTER (kind = 'payment') AS days_from_last_payment,
       min(days) FILTER (kind = 'increase') AS days_from_last_limit_increase,
       min(days) FILTER (kind = 'promo') AS days_from_last_promo
FROM gap
GROUP BY ALL
