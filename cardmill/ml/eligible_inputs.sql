SELECT * FROM model_inputs WHERE card_type = 'YC' AND consent_a = 1 AND consent_b = 1
