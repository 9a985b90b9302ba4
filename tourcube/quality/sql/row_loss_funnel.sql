-- uses: dataset_cells
SELECT dataset,
       CASE WHEN value_text IS NULL THEN 'empty_value'
            WHEN obs_value IS NULL THEN 'unreadable_value'
            WHEN list_count(checked) < len(checked) THEN 'null_code'
            WHEN list_contains(checked, '_T') THEN 'total_row'
            WHEN period_date IS NULL THEN 'not_quarterly'
            ELSE 'counted' END AS fate,
       count(*) AS row_count, sum(obs_value)::bigint AS value_sum
FROM (
    SELECT *, [country_code, code_1] || if(dataset = 'tourist_age_sex', [code_2], []) AS checked
    FROM dataset_cells
)
GROUP BY ALL
