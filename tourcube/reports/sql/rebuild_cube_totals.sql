-- uses: mart_tourists_by_demographics
SELECT territory_code,
       if(grouping(quarter) = 1, year::varchar, year || '-Q' || quarter) AS time_period_code,
       coalesce(country, '_T') AS country_code, coalesce(gender, '_T') AS sex_code,
       coalesce(age, '_T') AS age_group_code, sum(total_tourists)::bigint AS tourists
FROM (
    SELECT *, country_code AS country, sex_code AS gender, age_group_code AS age
    FROM mart_tourists_by_demographics
)
GROUP BY territory_code, year, CUBE (quarter, country, gender, age)
