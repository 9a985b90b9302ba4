-- uses: observations
SELECT territorio_en AS territorio, territorio_code,
       pais_residencia_en AS pais_residencia, pais_residencia_code,
       nivel_ingresos_en AS nivel_ingresos, nivel_ingresos_code,
       medidas_en AS medidas, medidas_code,
       time_period_en AS time_period, time_period_code, obs_value, year, quarter, period_date
FROM observations
WHERE dataset = 'tourist_revenue' AND value_text IS NOT NULL
