-- uses: stg_tourist_accommodations
SELECT accommodation_type_code, accommodation_category, count(*) AS row_count
FROM stg_tourist_accommodations
GROUP BY ALL
