SELECT card_no, max(changed_on) AS changed_on,
       last(limit_amount_to ORDER BY changed_on, limit_amount_to) AS current_limit,
       max(limit_amount_to) AS max_limit, max(changed_on) FILTER (is_increase) AS last_increase_date
FROM ${dated_limit_changes}
WHERE is_complete AND card_no IS NOT NULL
GROUP BY card_no
