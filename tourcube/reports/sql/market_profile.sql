-- uses: mart_tourists_by_accommodation, mart_tourists_by_demographics, mart_revenue_by_income
WITH stays AS (
    SELECT territory_code, country_code, year, sum(total_tourists)::bigint AS tourists,
           100 * sum(if(accommodation_category = 'Hotel', total_tourists, 0))
               / nullif(sum(total_tourists), 0) AS hotel_pct
    FROM mart_tourists_by_accommodation GROUP BY ALL
), people AS (
    SELECT territory_code, country_code, year,
           100 * sum(if(sex_code = 'F', total_tourists, 0))
               / nullif(sum(total_tourists), 0) AS female_pct,
           100 * sum(if(age_group_code = 'Y16T44', total_tourists, 0))
               / nullif(sum(total_tourists), 0) AS younger_pct
    FROM mart_tourists_by_demographics GROUP BY ALL
), incomes AS (
    SELECT territory_code, country_code, year,
           100 * sum(if(income_level_code = 'TRAMO_4', total_value, 0))
               / nullif(sum(total_value), 0) AS high_income_pct
    FROM mart_revenue_by_income WHERE measure_code = 'TURISTAS' GROUP BY ALL
)
SELECT * FROM stays
FULL JOIN people USING (territory_code, country_code, year)
FULL JOIN incomes USING (territory_code, country_code, year)
WHERE territory_code IS NOT NULL AND country_code <> '_O'
