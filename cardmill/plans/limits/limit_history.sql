WITH logged AS (
    SELECT card_no, changed_on, max(limit_amount_to) AS limit_amount,
           lag(max(limit_amount_to)) OVER (PARTITION BY card_no ORDER BY changed_on) AS previous_limit
    FROM ${dated_limit_changes}
    WHERE is_complete AND card_no IS NOT NULL
    GROUP BY card_no, changed_on)
SELECT card_no, changed_on AS valid_from,
       lead(changed_on) OVER (PARTITION BY card_no ORDER BY changed_on) - 1 AS valid_to,
       limit_amount, previous_limit
FROM logged
WHERE previous_limit IS DISTINCT FROM limit_amount
