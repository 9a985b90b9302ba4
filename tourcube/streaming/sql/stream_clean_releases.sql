-- uses: release_records
SELECT record_id, published_at, received_at, territorio_en AS territorio, territorio_code,
       pais_residencia_en AS pais_residencia, pais_residencia_code,
       tipo_alojamiento_en AS tipo_alojamiento, tipo_alojamiento_code,
       time_period_en AS time_period, time_period_code, obs_value, year, quarter, period_date
FROM release_records
WHERE value_text IS NOT NULL
