-- uses: mart_tourists_by_accommodation, mart_tourists_by_demographics
SELECT mart, period_date, count(*) AS mart_rows, sum(total_tourists)::bigint AS total_tourists
FROM (
    SELECT 'mart_tourists_by_accommodation' AS mart, * FROM mart_tourists_by_accommodation
    UNION ALL BY NAME
    SELECT 'mart_tourists_by_demographics' AS mart, * FROM mart_tourists_by_demographics
)
GROUP BY ALL
