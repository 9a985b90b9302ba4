-- uses: mart_tourists_by_accommodation
WITH mart AS (
    SELECT year, country_name, accommodation_category, total_tourists
    FROM mart_tourists_by_accommodation
), settings AS (
    SELECT 'year_country' AS selection, * FROM mart WHERE country_name IS NOT NULL
    UNION ALL SELECT 'country', * REPLACE (NULL AS year) FROM mart WHERE country_name IS NOT NULL
    UNION ALL SELECT 'year', * REPLACE (NULL AS country_name) FROM mart
    UNION ALL SELECT 'none', * REPLACE (NULL AS year, NULL AS country_name) FROM mart
)
SELECT selection, year, country_name, accommodation_category,
       sum(total_tourists)::bigint AS tourists,
       100 * tourists / nullif(sum(tourists) OVER (PARTITION BY selection, year, country_name), 0)
           AS share_pct
FROM settings
GROUP BY selection, year, country_name, accommodation_category
