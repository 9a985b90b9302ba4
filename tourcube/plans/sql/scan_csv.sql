-- uses: accommodation_source
SELECT nullif(COLUMNS(*), '') FROM accommodation_source
