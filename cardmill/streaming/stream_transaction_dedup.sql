SELECT sales_date, count(*) AS n_transactions, count(*) FILTER (reverse_adj = '3') AS n_reversals,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS net_amount
FROM ${distinct_transactions}
GROUP BY ALL
