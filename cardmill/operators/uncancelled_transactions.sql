-- Distinct transactions outside the marked groups that net to zero.
WITH sale AS ${distinct_transactions},
cancelled AS (
    SELECT customer_id, card_no, ref_no, sales_date, sale_time
    FROM sale
    GROUP BY ALL
    HAVING bool_or(reverse_adj = '3') AND coalesce(sum(amount), 0) = 0)
SELECT * FROM sale s
WHERE NOT EXISTS (
    SELECT 1 FROM cancelled c
    WHERE c.customer_id IS NOT DISTINCT FROM s.customer_id AND c.card_no IS NOT DISTINCT FROM s.card_no
      AND c.ref_no IS NOT DISTINCT FROM s.ref_no AND c.sales_date = s.sales_date
      AND c.sale_time IS NOT DISTINCT FROM s.sale_time)
