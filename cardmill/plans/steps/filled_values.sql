SELECT customer_id, date_of_data, feature, coalesce(x, fill_value) AS filled
FROM ${input_values} JOIN ${fit_preprocessing} USING (feature)
