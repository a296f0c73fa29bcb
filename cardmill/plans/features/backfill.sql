SELECT feature_table, date_of_data, count(*) AS n_rows, count(DISTINCT customer_id) AS n_customers,
       sum(control) AS control_total
FROM (SELECT 'spending' AS feature_table, date_of_data, customer_id, sum_amt AS control
      FROM ${spending_features}
      UNION ALL SELECT 'payment', date_of_data, customer_id, sum_pmt_amt FROM ${payment_features}
      UNION ALL SELECT 'account', date_of_data, customer_id, limit_cr FROM ${account_features}
      UNION ALL SELECT 'digital', date_of_data, customer_id, sum_ol_amt FROM ${digital_features})
WHERE date_of_data BETWEEN '202301' AND '202410'
GROUP BY ALL
