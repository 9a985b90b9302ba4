-- uses: mart_tourists_by_accommodation
SELECT territory_code, period_date, sum(total_tourists)::bigint AS tourists
FROM mart_tourists_by_accommodation
GROUP BY ALL
