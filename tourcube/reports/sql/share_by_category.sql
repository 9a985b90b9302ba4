-- uses: mart_tourists_by_accommodation
SELECT accommodation_category, sum(total_tourists)::bigint AS tourists,
       100 * tourists / nullif(sum(tourists) OVER (), 0) AS share_pct
FROM mart_tourists_by_accommodation
GROUP BY accommodation_category
