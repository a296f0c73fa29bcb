WITH RECURSIVE holding AS (SELECT * FROM cards WHERE customer_id IS NOT NULL),
reach(customer_id, other_id) AS (
    SELECT customer_id, customer_id FROM holding
    UNION
    SELECT r.customer_id, b.customer_id
    FROM reach r JOIN holding a ON a.customer_id = r.other_id JOIN holding b ON b.card_no = a.card_no),
grouped AS (SELECT customer_id, min(other_id) AS group_id FROM reach GROUP BY ALL),
exposure AS (
    SELECT group_id, count(*) AS n_cards, sum(card_limit) AS total
    FROM (SELECT group_id, card_no, max(limit_shop) AS card_limit
          FROM holding JOIN grouped USING (customer_id) WHERE card_no IS NOT NULL GROUP BY ALL)
    GROUP BY ALL)
SELECT customer_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_customers,
       coalesce(n_cards, 0) AS group_cards, coalesce(total, 0)::DECIMAL(28, 2) AS group_limit_shop
FROM grouped LEFT JOIN exposure USING (group_id)
