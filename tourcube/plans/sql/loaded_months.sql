-- What each month of the warehouse's raw tables holds.
-- uses: dataset_cells
SELECT dataset AS table_name, period_date AS period_month, count(*) AS row_count,
       sum(obs_value)::bigint AS value_sum,
       (sum(count(*)) OVER (PARTITION BY dataset))::bigint AS table_rows
FROM dataset_cells
WHERE value_text IS NOT NULL
GROUP BY dataset, period_date
