WITH seen AS (
    SELECT card_no, period_no AS date_of_data, last_day(try_strptime(period_no, '%Y%m')) AS month_end,
           max(limit_cr) AS snapshot_limit,
           lag(max(limit_cr)) OVER (PARTITION BY card_no ORDER BY period_no) AS previous_snapshot_limit
    FROM card_snapshots
    WHERE card_no IS NOT NULL AND limit_cr IS NOT NULL AND regexp_full_match(period_no, '[0-9]{4}(0[1-9]|1[0-2])')
    GROUP BY card_no, period_no)
SELECT s.card_no, date_of_data,
       CASE WHEN limit_amount IS NULL THEN 'unlogged_change' ELSE 'differs' END AS finding,
       snapshot_limit, limit_amount AS logged_limit, previous_snapshot_limit
FROM seen s
LEFT JOIN ${limit_history} h
    ON h.card_no = s.card_no AND month_end BETWEEN valid_from AND coalesce(valid_to, DATE 'infinity')
WHERE coalesce(limit_amount, previous_snapshot_limit) <> snapshot_limit
