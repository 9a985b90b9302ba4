-- Tourists per territory, country and quarter.
-- uses: mart_tourists_by_accommodation
SELECT territory_code, country_code, period_date, year, quarter,
       sum(total_tourists)::bigint AS tourists
FROM mart_tourists_by_accommodation
WHERE territory_code IS NOT NULL
GROUP BY ALL
