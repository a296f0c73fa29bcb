WITH settled AS (
    SELECT left(sales_date::VARCHAR, 6) AS date_of_data, customer_id, merchant_code,
           count(*) OVER (PARTITION BY left(sales_date::VARCHAR, 6)) AS month_rows
    FROM card_transactions
    WHERE send_status = 1 AND sales_date BETWEEN 10000000 AND 99999999
      AND try_strptime(sales_date::VARCHAR, '%Y%m%d') IS NOT NULL)
SELECT date_of_data, customer_id, merchant_code, count(*) AS est_rows, month_rows
FROM settled
GROUP BY date_of_data, month_rows, GROUPING SETS ((customer_id), (merchant_code))
HAVING count(*) * 100 >= month_rows AND (customer_id IS NOT NULL OR merchant_code IS NOT NULL)
