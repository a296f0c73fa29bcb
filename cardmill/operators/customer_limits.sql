SELECT customer_id, period_no AS date_of_data, max(available_cr_limit) AS available_cr_limit,
       coalesce(max(limit_cr), 0) AS limit_cr
FROM card_snapshots s
WHERE regexp_full_match(period_no, '[0-9]{4}(0[1-9]|1[0-2])')
  AND EXISTS (SELECT 1 FROM cards c
              WHERE c.customer_id = s.customer_id AND c.card_no = s.card_no
                AND left(c.expire_date, 6) >= s.period_no)
GROUP BY ALL
