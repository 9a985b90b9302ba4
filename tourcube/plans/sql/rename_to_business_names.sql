-- uses: stg_tourist_revenue
SELECT * FROM stg_tourist_revenue
