-- uses: mart_tourists_by_demographics
SELECT period_date, count(*) AS mart_rows, sum(total_tourists)::bigint AS total_tourists
FROM mart_tourists_by_demographics
GROUP BY ALL
