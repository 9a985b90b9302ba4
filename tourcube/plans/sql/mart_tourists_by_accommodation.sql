-- uses: stg_tourist_accommodations
SELECT period_date, year, quarter,
       * EXCLUDE (time_period_code, period_date, year, quarter, tourists),
       sum(tourists)::bigint AS total_tourists
FROM stg_tourist_accommodations
WHERE period_date IS NOT NULL AND '_T' NOT IN (country_code, accommodation_type_code)
GROUP BY ALL
