-- uses: clean_accommodations, accommodation_types, clean_age_sex, age_groups
SELECT 'TIPO_ALOJAMIENTO' AS dimension_name, tipo_alojamiento_code AS code,
       tipo_alojamiento AS published_label,
       coalesce(tipo_alojamiento, fallback, tipo_alojamiento_code) AS shown_label,
       count(*) AS row_count
FROM clean_accommodations LEFT JOIN accommodation_types t ON t.code = tipo_alojamiento_code
GROUP BY ALL
UNION ALL
SELECT 'EDAD', edad_code, edad, coalesce(edad, fallback, edad_code), count(*)
FROM clean_age_sex LEFT JOIN age_groups ON code = edad_code
GROUP BY ALL
