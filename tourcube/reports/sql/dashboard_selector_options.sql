-- uses: mart_tourists_by_accommodation, mart_tourists_by_demographics
SELECT selector, choice, sum(total_tourists)::bigint AS tourists
FROM (
    SELECT 'year' AS selector, year::varchar AS choice, total_tourists
    FROM mart_tourists_by_accommodation
    UNION ALL SELECT 'country_name', country_name, total_tourists
    FROM mart_tourists_by_accommodation
    UNION ALL SELECT 'sex', sex, total_tourists
    FROM mart_tourists_by_demographics
)
WHERE choice IS NOT NULL
GROUP BY selector, choice
