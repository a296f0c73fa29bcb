SELECT customer_id, strftime(changed_on, '%Y%m') AS date_of_data,
       nullif(count(DISTINCT changed_on) FILTER (is_increase), 0) AS count_inc,
       max(limit_amount_to::DOUBLE) FILTER (is_increase) AS max_limit,
       nullif(count(DISTINCT changed_on) FILTER (NOT is_increase), 0) AS count_chg,
       max(changed_on) FILTER (is_increase) AS last_inc_limit_date,
       last(limit_amount_to::DOUBLE ORDER BY changed_on, limit_amount_to) FILTER (is_increase)
           AS last_inc_limit_amount_to,
       max(changed_on) FILTER (NOT is_increase) AS last_chg_limit_date
FROM ${distinct_changes}
GROUP BY ALL
