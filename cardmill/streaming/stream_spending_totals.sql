SELECT customer_id, date_of_data, count(*) AS count_spending, sum(amount)::DOUBLE AS sum_amt,
       max(amount)::DOUBLE AS max_amt, min(amount)::DOUBLE AS min_amt, avg(amount) AS avg_amt
FROM ${purchases}
GROUP BY ALL
