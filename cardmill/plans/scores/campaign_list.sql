SELECT model_name, date_of_data, customer_id, score,
       row_number() OVER (PARTITION BY model_name, date_of_data ORDER BY score DESC, customer_id) AS list_rank
FROM ${score_table_upsert}
JOIN ${model_cutoffs} USING (model_name)
JOIN customer_attributes USING (customer_id, date_of_data)
WHERE score >= cutoff AND card_type = 'YC' AND consent_a = 1 AND consent_b = 1
