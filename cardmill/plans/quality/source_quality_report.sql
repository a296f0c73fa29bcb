WITH source AS (
    SELECT 'card_transactions' AS table_name, customer_id, card_no, sales_date::VARCHAR AS day_text, copies
    FROM (SELECT *, count(*) AS copies FROM card_transactions GROUP BY ALL)
    UNION ALL SELECT 'cards', customer_id, card_no, expire_date, copies
    FROM (SELECT *, count(*) AS copies FROM cards GROUP BY ALL)
    UNION ALL SELECT 'card_snapshots', customer_id, card_no, period_no || '01', copies
    FROM (SELECT *, count(*) AS copies FROM card_snapshots GROUP BY ALL)
    UNION ALL SELECT 'payments', customer_id, NULL, payment_date::VARCHAR, copies
    FROM (SELECT *, count(*) AS copies FROM payments GROUP BY ALL)
    UNION ALL SELECT 'payment_status', customer_id, NULL, period_no || '01', copies
    FROM (SELECT *, count(*) AS copies FROM payment_status GROUP BY ALL)
    UNION ALL SELECT 'limit_changes', customer_id, card_no, input_date, copies
    FROM (SELECT *, count(*) AS copies FROM limit_changes GROUP BY ALL)
    UNION ALL SELECT 'promo_responses', customer_id, NULL, sent_date::VARCHAR, copies
    FROM (SELECT *, count(*) AS copies FROM promo_responses GROUP BY ALL)),
listed(table_name, has_cards) AS (
    VALUES ('card_transactions', true), ('cards', true), ('card_snapshots', true), ('payments', false),
           ('payment_status', false), ('limit_changes', true), ('promo_responses', false)),
judged AS (
    SELECT *,
           regexp_full_match(day_text, '[0-9]{8}') AND try_strptime(day_text, '%Y%m%d') IS NOT NULL AS is_dated,
           customer_id NOT IN (SELECT customer_id FROM cards WHERE customer_id IS NOT NULL)
               AND customer_id IS NOT NULL AS is_stranger,
           card_no NOT IN (SELECT card_no FROM cards WHERE card_no IS NOT NULL)
               AND card_no IS NOT NULL AS is_unlisted
    FROM source)
SELECT table_name, coalesce(sum(copies), 0)::BIGINT AS n_rows, coalesce(sum(copies - 1), 0)::BIGINT AS n_repeats,
       coalesce(sum(copies) FILTER (is_dated IS NOT TRUE), 0)::BIGINT AS n_bad_date,
       coalesce(sum(copies) FILTER (customer_id IS NULL), 0)::BIGINT AS n_no_customer,
       coalesce(sum(copies) FILTER (is_stranger), 0)::BIGINT AS n_unknown_customer,
       CASE WHEN has_cards THEN coalesce(sum(copies) FILTER (is_unlisted), 0)::BIGINT END AS n_unknown_card
FROM listed LEFT JOIN judged USING (table_name)
GROUP BY table_name, has_cards
