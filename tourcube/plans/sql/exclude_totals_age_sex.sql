-- uses: clean_age_sex
SELECT * FROM clean_age_sex WHERE '_T' NOT IN (sexo_code, edad_code)
