SELECT *, coalesce(log_type ILIKE '%increase%', false) AS is_increase,
       limit_amount_from IS NOT NULL AND limit_amount_to IS NOT NULL AS is_complete
FROM (SELECT *, try_strptime(input_date, '%Y%m%d')::DATE AS changed_on
      FROM limit_changes
      WHERE regexp_full_match(input_date, '[0-9]{8}'))
WHERE changed_on IS NOT NULL
