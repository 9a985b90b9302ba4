-- Each release record once, with the codes of its cell under their business names.
-- uses: observations
SELECT DISTINCT *, territorio_code AS territory_code, pais_residencia_code AS country_code,
       tipo_alojamiento_code AS accommodation_type_code,
       CASE WHEN territorio_code || pais_residencia_code || tipo_alojamiento_code
                 || time_period_code IS NOT NULL
            THEN [territorio_code, pais_residencia_code, tipo_alojamiento_code, time_period_code]
       END AS cell
FROM observations
WHERE dataset = 'accommodation_releases'
