-- uses: loaded_months
SELECT * FROM loaded_months WHERE table_name = 'tourist_accommodations'
