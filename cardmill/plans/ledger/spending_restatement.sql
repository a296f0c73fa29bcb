WITH loaded_in_time AS (SELECT * FROM card_transactions WHERE loaded_at < TIMESTAMPTZ '2024-07-01 00:00:00+00'),
earlier AS (
    WITH card_transactions AS (SELECT * FROM loaded_in_time)
    SELECT customer_id, date_of_data, count(*) AS n, sum(amount)::DECIMAL(28, 2) AS total
    FROM ${typed_purchases} GROUP BY ALL),
later AS (
    SELECT customer_id, date_of_data, count(*) AS n, sum(amount)::DECIMAL(28, 2) AS total
    FROM ${typed_purchases} GROUP BY ALL)
SELECT coalesce(e.customer_id, l.customer_id) AS customer_id,
       coalesce(e.date_of_data, l.date_of_data) AS date_of_data,
       CASE WHEN e.n IS NULL THEN 'insert' WHEN l.n IS NULL THEN 'delete' ELSE 'update' END AS change_type,
       e.n AS old_count, e.total AS old_sum, l.n AS new_count, l.total AS new_sum
FROM earlier e
FULL JOIN later l ON e.customer_id IS NOT DISTINCT FROM l.customer_id AND e.date_of_data = l.date_of_data
WHERE coalesce(e.date_of_data, l.date_of_data) <= '202406'
  AND (e.n IS DISTINCT FROM l.n OR e.total IS DISTINCT FROM l.total)
