-- uses: stg_tourist_age_sex
SELECT * FROM stg_tourist_age_sex WHERE country_code <> '_T'
