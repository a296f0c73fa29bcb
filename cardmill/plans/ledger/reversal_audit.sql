SELECT customer_id, card_no, ref_no, sales_date, sale_time, count(*) AS n_rows,
       count(*) FILTER (reverse_adj = '3') AS n_flagged,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS net_amount,
       CASE WHEN net_amount = 0 THEN 'cancelled' WHEN max(amount) > 0 THEN 'partial' ELSE 'unmatched' END
           AS outcome,
       CASE WHEN outcome = 'partial' THEN sum(amount) FILTER (amount > 0) ELSE 0 END::DECIMAL(28, 2)
           AS kept_amount
FROM ${distinct_transactions}
GROUP BY customer_id, card_no, ref_no, sales_date, sale_time
HAVING n_flagged > 0
