-- uses: dataset_cells
WITH dated AS (
    SELECT *, coalesce(
        year(period_date),
        try_cast(regexp_extract(time_period_code, '^ *([0-9]{4}) *$', 1) AS bigint)
    ) AS year
    FROM dataset_cells
    WHERE obs_value IS NOT NULL
)
SELECT dataset, territory_code, country_code, code_1, code_2, year,
       (sum(obs_value) FILTER (period_date IS NULL))::bigint AS annual_value,
       coalesce(sum(obs_value) FILTER (period_date IS NOT NULL), 0)::bigint AS quarter_sum,
       count(DISTINCT period_date) AS quarters, annual_value - quarter_sum AS difference
FROM dated
WHERE year IS NOT NULL
GROUP BY dataset, territory_code, country_code, code_1, code_2, year
HAVING difference <> 0
