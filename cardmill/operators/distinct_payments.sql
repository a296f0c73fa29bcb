-- Validly dated payments, each once, with the first day of the month whose bill they settle.
SELECT *, (date_trunc('month', paid_on - 10) + INTERVAL 1 MONTH)::DATE AS cycle_start
FROM (SELECT DISTINCT *, try_strptime(payment_date::VARCHAR, '%Y%m%d')::DATE AS paid_on
      FROM payments
      WHERE payment_date BETWEEN 10000000 AND 99999999)
WHERE paid_on IS NOT NULL
