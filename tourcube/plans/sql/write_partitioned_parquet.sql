-- uses: clean_accommodations
SELECT * FROM clean_accommodations
