-- The cleaning applied to the online rows alone, whatever their statement month.
SELECT *
FROM (SELECT DISTINCT * EXCLUDE (period_no) FROM ${distinct_transactions} WHERE is_online)
WINDOW same_sale AS (PARTITION BY customer_id, card_no, ref_no, sales_date, sale_time)
QUALIFY amount >= 0
    AND NOT (coalesce(bool_or(reverse_adj = '3') OVER same_sale, false) AND sum(amount) OVER same_sale = 0)
