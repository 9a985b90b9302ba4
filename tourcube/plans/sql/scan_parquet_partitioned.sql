-- uses: clean_age_sex
SELECT * EXCLUDE (year), year FROM clean_age_sex
