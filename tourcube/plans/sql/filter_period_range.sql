-- uses: clean_accommodations
SELECT * EXCLUDE (year) FROM clean_accommodations
WHERE period_date BETWEEN DATE '2020-01-01' AND DATE '2021-12-31'
