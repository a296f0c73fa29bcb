WITH card AS ${card_types},
arrived AS (
    SELECT left(sales_date::VARCHAR, 6) AS date_of_data, count(*) AS n_raw,
           count(*) FILTER (send_status = 1) AS n_settled
    FROM card_transactions
    WHERE sales_date BETWEEN 10000000 AND 99999999 AND try_strptime(sales_date::VARCHAR, '%Y%m%d') IS NOT NULL
    GROUP BY ALL),
sale AS ${distinct_transactions},
typed AS (SELECT * FROM sale LEFT JOIN card USING (card_no)),
uncancelled AS (SELECT * FROM ${uncancelled_transactions} LEFT JOIN card USING (card_no)),
clean AS (SELECT * FROM uncancelled WHERE amount >= 0)
SELECT a.*,
       (SELECT count(*) FROM sale x WHERE x.date_of_data = a.date_of_data) AS n_distinct,
       (SELECT count(*) FROM typed x WHERE x.date_of_data = a.date_of_data) AS n_typed,
       (SELECT count(*) FROM uncancelled x WHERE x.date_of_data = a.date_of_data) AS n_uncancelled,
       (SELECT count(*) FROM clean x WHERE x.date_of_data = a.date_of_data) AS n_clean,
       (SELECT count(DISTINCT [customer_id]) FROM clean x WHERE x.date_of_data = a.date_of_data) AS n_customers
FROM arrived a
