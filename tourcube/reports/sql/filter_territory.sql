-- uses: mart_tourists_by_accommodation
SELECT year, accommodation_category, sum(total_tourists)::bigint AS tourists,
       100 * tourists / nullif(sum(tourists) OVER (PARTITION BY year), 0) AS share_pct
FROM mart_tourists_by_accommodation
WHERE territory_code = 'XT000001'
GROUP BY year, accommodation_category
