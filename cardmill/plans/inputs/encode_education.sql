WITH known AS (SELECT DISTINCT coalesce(nullif(education, 99), 9999)::VARCHAR AS known_level FROM ${training_cohort})
SELECT customer_id, date_of_data, 'education_' || known_level AS indicator_name,
       coalesce(nullif(education, 99), 9999)::VARCHAR AS education_level,
       (education_level = known_level)::INT AS indicator_value
FROM model_inputs, known
