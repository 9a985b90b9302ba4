-- uses: clean_revenue
SELECT territorio_code AS territory_code, territorio AS territory_name,
       pais_residencia_code AS country_code, pais_residencia AS country_name,
       nivel_ingresos_code AS income_level_code, nivel_ingresos AS income_level,
       time_period_code, period_date,
       year(period_date) AS year, quarter::bigint AS quarter, obs_value AS tourists
FROM clean_revenue
WHERE obs_value IS NOT NULL
