-- uses: clean_age_sex, age_groups
SELECT territorio_code AS territory_code, territorio AS territory_name,
       pais_residencia_code AS country_code, pais_residencia AS country_name,
       sexo_code AS sex_code, sexo AS sex, edad_code AS age_group_code,
       coalesce(edad, fallback, edad_code) AS age_group, time_period_code, period_date,
       year(period_date) AS year, quarter::bigint AS quarter, obs_value AS tourists
FROM clean_age_sex LEFT JOIN age_groups ON code = edad_code
WHERE obs_value IS NOT NULL AND '_T' NOT IN (sexo_code, edad_code)
