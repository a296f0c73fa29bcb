-- Settled, validly dated transactions, each once, with their month and merchant group.
SELECT customer_id, card_no, period_no, ref_no, sold_on AS sales_date, sale_time, amount, delete_flag,
       reverse_adj, sub_prod_type, merchant_code,
       CASE WHEN merchant_code BETWEEN '5811' AND '5814' OR merchant_code IN ('5499', '5921') THEN 'restaurants'
            WHEN merchant_code BETWEEN '3300' AND '3499' OR merchant_code BETWEEN '4000' AND '4799'
                THEN 'transportation'
            WHEN merchant_code BETWEEN '3500' AND '3999' OR merchant_code BETWEEN '5815' AND '5818'
                OR merchant_code BETWEEN '5941' AND '5946' OR merchant_code IN ('5733', '7011', '7832')
                THEN 'leisure'
            WHEN merchant_code BETWEEN '8000' AND '8999'
                OR merchant_code IN ('5122', '5912', '7298', '7992', '7997') THEN 'wellness'
            WHEN merchant_code BETWEEN '3000' AND '3299' THEN 'airline'
            WHEN merchant_code BETWEEN '5600' AND '5699' OR merchant_code = '5311' THEN 'fashion'
            ELSE 'other' END AS merchant_group,
       coalesce(bool_or(online_flag = 'Y'), false) AS is_online,
       strftime(sold_on, '%Y%m') AS date_of_data,
       date_trunc('month', sold_on)::DATE AS month_start
FROM (SELECT *, try_strptime(sales_date::VARCHAR, '%Y%m%d')::DATE AS sold_on
      FROM card_transactions
      WHERE send_status = 1 AND sales_date BETWEEN 10000000 AND 99999999)
WHERE sold_on IS NOT NULL
GROUP BY customer_id, card_no, period_no, ref_no, sold_on, sale_time, amount, delete_flag, reverse_adj,
         sub_prod_type, merchant_code
