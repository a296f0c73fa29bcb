SELECT * FROM ${account_features} WHERE date_of_data BETWEEN '202301' AND '202312'
