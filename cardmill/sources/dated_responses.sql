SELECT *
FROM (SELECT *, try_strptime(sent_date::VARCHAR, '%Y%m%d')::DATE AS sent_on
      FROM promo_responses
      WHERE sent_date BETWEEN 10000000 AND 99999999)
WHERE sent_on IS NOT NULL
