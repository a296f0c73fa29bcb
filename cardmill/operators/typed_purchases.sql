-- Each purchase once for every type of its card.
SELECT p.*, coalesce(t.card_type, 'CR') AS card_type
FROM ${purchases} p LEFT JOIN ${card_types} t USING (card_no)
