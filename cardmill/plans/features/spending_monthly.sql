SELECT * FROM ${spending_features} WHERE date_of_data BETWEEN '202301' AND '202409'
