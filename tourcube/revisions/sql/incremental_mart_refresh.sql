-- uses: revised_observations, accommodation_types
SELECT period_date, year(period_date) AS year, quarter(period_date) AS quarter,
       territorio_code AS territory_code, territorio_en AS territory_name,
       pais_residencia_code AS country_code, pais_residencia_en AS country_name,
       tipo_alojamiento_code AS accommodation_type_code,
       coalesce(tipo_alojamiento_en, fallback, tipo_alojamiento_code) AS accommodation_type,
       category AS accommodation_category, sum(obs_value)::bigint AS total_tourists
FROM revised_observations LEFT JOIN accommodation_types ON code = tipo_alojamiento_code
WHERE obs_value IS NOT NULL AND period_date IS NOT NULL
  AND '_T' NOT IN (pais_residencia_code, tipo_alojamiento_code)
GROUP BY ALL
