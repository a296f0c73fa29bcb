SELECT * EXCLUDE (pay_history_all) FROM ${payment_features} WHERE date_of_data BETWEEN '202301' AND '202312'
