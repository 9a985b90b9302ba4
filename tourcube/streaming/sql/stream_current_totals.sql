-- uses: newest_records, accommodation_types
SELECT territory_code, period_date, category AS accommodation_category, count(*) AS cells,
       sum(obs_value)::bigint AS tourists
FROM newest_records LEFT JOIN accommodation_types ON code = accommodation_type_code
WHERE obs_value IS NOT NULL AND period_date IS NOT NULL
  AND '_T' NOT IN (country_code, accommodation_type_code)
GROUP BY ALL
