SELECT customer_id, period_no AS date_of_data, try_strptime(period_no, '%Y%m')::DATE AS month_start,
       pay_history_all
FROM payment_status
WHERE regexp_full_match(period_no, '[0-9]{4}(0[1-9]|1[0-2])')
