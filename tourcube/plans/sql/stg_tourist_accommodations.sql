-- uses: clean_accommodations, accommodation_types
SELECT territorio_code AS territory_code, territorio AS territory_name,
       pais_residencia_code AS country_code, pais_residencia AS country_name,
       tipo_alojamiento_code AS accommodation_type_code,
       coalesce(tipo_alojamiento, fallback, tipo_alojamiento_code) AS accommodation_type,
       category AS accommodation_category, time_period_code, period_date,
       year(period_date) AS year, quarter::bigint AS quarter, obs_value AS tourists
FROM clean_accommodations LEFT JOIN accommodation_types ON code = tipo_alojamiento_code
WHERE obs_value IS NOT NULL
