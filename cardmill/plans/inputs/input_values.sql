-- One row per modelling-table row and numeric input, whose value is null unless finite.
SELECT customer_id, date_of_data, is_increase, education, feature, CASE WHEN isfinite(raw) THEN raw END AS x,
       (card_type = 'YC' AND consent_a = 1 AND consent_b = 1) IS TRUE AS is_eligible,
       (is_eligible AND date_of_data BETWEEN '202401' AND '202410' AND is_increase IN (0, 1)) IS TRUE AS in_cohort
FROM model_inputs
UNPIVOT INCLUDE NULLS (raw FOR feature IN (
    COLUMNS(* EXCLUDE (customer_id, date_of_data, card_type, consent_a, consent_b, is_increase, education))))
