-- uses: mart_tourists_by_accommodation
SELECT country_code, accommodation_category, sum(total_tourists)::bigint AS tourists,
       100 * tourists / nullif(sum(tourists) OVER (PARTITION BY country_code), 0) AS share_pct
FROM mart_tourists_by_accommodation
GROUP BY country_code, accommodation_category
