SELECT *, try_strptime(date_of_data, '%Y%m')::DATE AS month_start
FROM customer_attributes
WHERE regexp_full_match(date_of_data, '[0-9]{4}(0[1-9]|1[0-2])')
