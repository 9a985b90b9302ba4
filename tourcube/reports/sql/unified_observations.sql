-- uses: dataset_cells
SELECT * EXCLUDE (value_text, status_code),
       coalesce('_T' IN (country_code, code_1, code_2), false) AS is_total, status_code
FROM dataset_cells
WHERE obs_value IS NOT NULL
