-- uses: dataset_cells
SELECT dataset, territory_code, country_code, code_1, code_2, time_period_code,
       count(*) AS row_count, count(DISTINCT obs_value) AS distinct_values,
       min(obs_value) AS min_value, max(obs_value) AS max_value
FROM dataset_cells
GROUP BY ALL HAVING count(*) > 1
