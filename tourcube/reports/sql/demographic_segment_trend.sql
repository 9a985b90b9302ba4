-- uses: mart_tourists_by_demographics
SELECT territory_code, period_date, sex_code, age_group_code,
       sum(total_tourists)::bigint AS tourists,
       100 * tourists / nullif(sum(tourists) OVER (PARTITION BY territory_code, period_date), 0)
           AS share_pct
FROM mart_tourists_by_demographics
GROUP BY territory_code, period_date, sex_code, age_group_code
