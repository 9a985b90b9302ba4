-- uses: newest_records
SELECT territory_code, country_code, accommodation_type_code, time_period_code,
       obs_value AS tourists, record_id, published_at
FROM newest_records
WHERE obs_value IS NOT NULL
