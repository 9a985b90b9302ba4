-- uses: mart_tourists_by_demographics
SELECT territory_code, year, sex_code, age_group_code, sum(total_tourists)::bigint AS tourists
FROM mart_tourists_by_demographics
GROUP BY ALL
