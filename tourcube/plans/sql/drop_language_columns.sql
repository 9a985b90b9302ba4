-- uses: accommodation_source
SELECT COLUMNS(lambda name: NOT ends_with(name, '#es')) FROM accommodation_source
