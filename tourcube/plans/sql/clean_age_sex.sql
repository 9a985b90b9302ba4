-- uses: observations
SELECT territorio_en AS territorio, territorio_code,
       pais_residencia_en AS pais_residencia, pais_residencia_code,
       sexo_en AS sexo, sexo_code, edad_en AS edad, edad_code,
       time_period_en AS time_period, time_period_code, obs_value, year, quarter, period_date
FROM observations
WHERE dataset = 'tourist_age_sex' AND value_text IS NOT NULL
