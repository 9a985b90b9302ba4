-- uses: stg_tourist_accommodations
SELECT * FROM stg_tourist_accommodations WHERE '_T' NOT IN (country_code, accommodation_type_code)
