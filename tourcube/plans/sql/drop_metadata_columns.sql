-- uses: accommodation_source
SELECT COLUMNS(lambda name: NOT contains(name, '_OBSERVACION')) FROM accommodation_source
