SELECT strftime(loaded_at AT TIME ZONE 'UTC', '%Y%m') AS load_month,
       CASE WHEN sales_date NOT BETWEEN 10000000 AND 99999999
                 OR try_strptime(sales_date::VARCHAR, '%Y%m%d') IS NULL THEN 'bad_date'
            WHEN regexp_full_match(printf('%06d', sale_time), '([01][0-9]|2[0-3])([0-5][0-9]){2}') IS NOT TRUE
                THEN 'bad_time'
            WHEN regexp_full_match(period_no::VARCHAR, '[0-9]{4}(0[1-9]|1[0-2])') IS NOT TRUE THEN 'bad_period'
            WHEN customer_id IS NULL THEN 'no_customer'
            WHEN amount IS NULL THEN 'no_amount'
            ELSE 'accepted' END AS outcome,
       count(*) AS n_rows, sum(amount)::DECIMAL(28, 2) AS total_amount
FROM card_transactions
GROUP BY ALL
