-- uses: stg_tourist_accommodations
SELECT * FROM stg_tourist_accommodations
