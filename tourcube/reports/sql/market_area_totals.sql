-- uses: mart_tourists_by_accommodation
SELECT year, area_code, count(DISTINCT country_code) AS countries,
       sum(total_tourists)::bigint AS tourists,
       100 * tourists / nullif(sum(tourists) OVER (PARTITION BY year), 0) AS share_pct
FROM mart_tourists_by_accommodation
JOIN territories USING (territory_code)
LEFT JOIN code_lists ON dimension_name = 'PAIS_RESIDENCIA' AND code = country_code
WHERE parent_code IS NULL
GROUP BY year, area_code
