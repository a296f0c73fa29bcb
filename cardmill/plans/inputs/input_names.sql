SELECT column_name AS feature FROM (DESCRIBE model_inputs) WHERE column_type = 'DOUBLE'
