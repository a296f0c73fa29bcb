SELECT DISTINCT card_no, CASE WHEN business_code LIKE 'Z%' THEN 'YC' ELSE 'CR' END AS card_type FROM cards
