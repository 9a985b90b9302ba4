-- uses: mart_tourists_by_demographics
SELECT year, age_group, sum(total_tourists)::bigint AS tourists
FROM mart_tourists_by_demographics
WHERE sex = 'Female'
GROUP BY ALL
