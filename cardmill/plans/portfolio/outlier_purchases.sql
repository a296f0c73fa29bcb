WITH purchase AS ${purchases},
bounds AS (
    SELECT merchant_group, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
    FROM (SELECT merchant_group, quantile_cont(amount::DECIMAL(24, 4), 0.25) AS q1,
                 quantile_cont(amount::DECIMAL(24, 4), 0.75) AS q3
          FROM purchase GROUP BY ALL))
SELECT merchant_group, date_of_data, low::DOUBLE AS lower_bound, high::DOUBLE AS upper_bound,
       count(*) AS n_purchases, count(*) FILTER (amount NOT BETWEEN low AND high) AS n_outliers,
       sum(amount)::DECIMAL(28, 2) AS total_amount,
       sum(least(greatest(amount, low), high))::DOUBLE AS capped_amount
FROM purchase JOIN bounds USING (merchant_group)
GROUP BY ALL
