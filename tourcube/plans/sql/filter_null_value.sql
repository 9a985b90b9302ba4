-- uses: clean_accommodations
SELECT * FROM clean_accommodations WHERE obs_value IS NOT NULL
