WITH running AS (
    SELECT DISTINCT card_no, date_of_data, sales_date,
           sum(amount) OVER (PARTITION BY card_no, date_of_data ORDER BY sales_date) AS total
    FROM ${distinct_transactions})
SELECT card_no, date_of_data, sales_date AS alert_date, total::DECIMAL(28, 2) AS running_amount, limit_shop
FROM running JOIN (SELECT card_no, max(limit_shop) AS limit_shop FROM cards GROUP BY ALL) USING (card_no)
WHERE limit_shop > 0 AND total > limit_shop
QUALIFY row_number() OVER (PARTITION BY card_no, date_of_data ORDER BY sales_date) = 1
