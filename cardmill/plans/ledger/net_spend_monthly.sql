WITH standing AS (SELECT * FROM ${uncancelled_transactions} WHERE customer_id IS NOT NULL),
refund AS (
    SELECT *, (SELECT max(p.date_of_data) FROM standing p
               WHERE p.amount >= 0 AND p.customer_id = r.customer_id AND p.card_no = r.card_no
                 AND p.ref_no = r.ref_no AND p.sales_date <= r.sales_date) AS purchase_month
    FROM standing r
    WHERE amount < 0),
booking AS (
    SELECT customer_id, date_of_data, 'purchase' AS kind, amount FROM standing WHERE amount >= 0
    UNION ALL
    SELECT customer_id, coalesce(purchase_month, date_of_data),
           CASE WHEN purchase_month IS NULL THEN 'unmatched' ELSE 'matched' END, amount
    FROM refund)
SELECT customer_id, date_of_data,
       coalesce(sum(amount) FILTER (kind = 'purchase'), 0)::DECIMAL(28, 2) AS gross_amount,
       coalesce(sum(-amount) FILTER (kind = 'matched'), 0)::DECIMAL(28, 2) AS matched_refunds,
       coalesce(sum(-amount) FILTER (kind = 'unmatched'), 0)::DECIMAL(28, 2) AS unmatched_refunds,
       sum(amount)::DECIMAL(28, 2) AS net_amount
FROM booking
GROUP BY ALL
