-- uses: stg_tourist_accommodations
SELECT * FROM stg_tourist_accommodations WHERE period_date IS NOT NULL
