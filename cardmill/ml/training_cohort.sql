SELECT * FROM ${eligible_inputs} WHERE date_of_data BETWEEN '202401' AND '202410' AND is_increase IN (0, 1)
