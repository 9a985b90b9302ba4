-- uses: dimension_members, mart_tourists_by_accommodation, accommodation_types
WITH preferred AS (
    SELECT dimension_name, code, label FROM dimension_members
    WHERE code <> '' AND label <> ''
    GROUP BY dimension_name, code, label
    QUALIFY row_number() OVER (PARTITION BY dimension_name, code ORDER BY count(*) DESC, label) = 1
)
SELECT period_date, year, quarter, territory_code, territory.label AS territory_name,
       country_code, country.label AS country_name, accommodation_type_code,
       coalesce(kind.label, known.fallback, accommodation_type_code) AS accommodation_type,
       accommodation_category, sum(total_tourists)::bigint AS total_tourists
FROM mart_tourists_by_accommodation
LEFT JOIN preferred territory
    ON territory.dimension_name = 'TERRITORIO' AND territory.code = territory_code
LEFT JOIN preferred country
    ON country.dimension_name = 'PAIS_RESIDENCIA' AND country.code = country_code
LEFT JOIN preferred kind
    ON kind.dimension_name = 'TIPO_ALOJAMIENTO' AND kind.code = accommodation_type_code
LEFT JOIN accommodation_types known ON known.code = accommodation_type_code
GROUP BY ALL
