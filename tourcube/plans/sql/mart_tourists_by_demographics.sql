-- uses: stg_tourist_age_sex
SELECT period_date, year, quarter,
       * EXCLUDE (time_period_code, period_date, year, quarter, tourists),
       sum(tourists)::bigint AS total_tourists
FROM stg_tourist_age_sex
WHERE period_date IS NOT NULL AND country_code <> '_T'
GROUP BY ALL
