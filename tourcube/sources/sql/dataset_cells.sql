-- Every row of the three datasets, reduced to the cell it states.
-- uses: observations
SELECT dataset, territorio_code AS territory_code, pais_residencia_code AS country_code,
       coalesce(tipo_alojamiento_code, sexo_code, nivel_ingresos_code) AS code_1,
       coalesce(edad_code, medidas_code) AS code_2,
       time_period_code, period_date, value_text, obs_value,
       estado_observacion_code AS status_code
FROM observations
WHERE dataset <> 'accommodation_releases'
