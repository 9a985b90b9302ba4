-- uses: mart_revenue_by_income
SELECT money.territory_code, money.year, money.income_level_code, count(*) AS cells,
       sum(money.total_value)::bigint AS spend, sum(persons.total_value)::bigint AS tourists,
       spend / nullif(tourists, 0) AS spend_per_tourist
FROM mart_revenue_by_income money
JOIN mart_revenue_by_income persons
    ON money.territory_code IS NOT DISTINCT FROM persons.territory_code
    AND money.country_code = persons.country_code
    AND money.income_level_code = persons.income_level_code
    AND money.period_date = persons.period_date
WHERE money.measure_code = 'GASTO' AND persons.measure_code = 'TURISTAS'
GROUP BY money.territory_code, money.year, money.income_level_code
