SELECT customer_id, date_of_data, feature, is_increase, x IS NULL AS is_missing,
       CASE WHEN contains(feature, 'days_from') THEN max(x) OVER (PARTITION BY feature) ELSE 0 END AS fill_value,
       coalesce(x, fill_value) AS filled
FROM ${input_values}
WHERE in_cohort
