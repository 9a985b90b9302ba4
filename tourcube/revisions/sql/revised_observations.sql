-- The accommodation rows, with each released cell replaced by its newest record.
-- uses: newest_records
SELECT * FROM observations
ANTI JOIN newest_records
    USING (territorio_code, pais_residencia_code, tipo_alojamiento_code, time_period_code)
WHERE dataset = 'tourist_accommodations'
UNION ALL BY NAME
SELECT * EXCLUDE (territory_code, country_code, accommodation_type_code, cell) FROM newest_records
