-- The members of the star schema and their numbers of facts, without their keys.
-- uses: mart_tourists_by_accommodation, mart_tourists_by_demographics, mart_revenue_by_income
-- uses: accommodation_types, age_groups
WITH facts AS (
    SELECT DISTINCT 'accommodation' AS kind, period_date,
           ['TERRITORIO', 'PAIS_RESIDENCIA', 'TIPO_ALOJAMIENTO'] AS names,
           [territory_code, country_code, accommodation_type_code] AS codes
    FROM mart_tourists_by_accommodation
    UNION
    SELECT 'demographics', period_date, ['TERRITORIO', 'PAIS_RESIDENCIA', 'SEXO', 'EDAD'],
           [territory_code, country_code, sex_code, age_group_code]
    FROM mart_tourists_by_demographics
    UNION
    SELECT 'revenue', period_date, ['TERRITORIO', 'PAIS_RESIDENCIA', 'NIVEL_INGRESOS', 'MEDIDAS'],
           [territory_code, country_code, income_level_code, measure_code]
    FROM mart_revenue_by_income
), mentions AS (
    SELECT kind, unnest(names) AS dimension_name, unnest(codes) AS code, NULL AS text FROM facts
    UNION ALL SELECT 'list', 'TERRITORIO', territory_code, name_en FROM territories
    UNION ALL SELECT 'list', dimension_name, code, label_en FROM code_lists
    WHERE dimension_name IN
        ('PAIS_RESIDENCIA', 'TIPO_ALOJAMIENTO', 'SEXO', 'EDAD', 'NIVEL_INGRESOS', 'MEDIDAS')
    UNION ALL SELECT 'fallback', 'TIPO_ALOJAMIENTO', code, fallback FROM accommodation_types
    UNION ALL SELECT 'fallback', 'EDAD', code, fallback FROM age_groups
)
SELECT dimension_name, code,
       coalesce(
           max(text) FILTER (kind = 'list' AND text <> ''), max(text) FILTER (kind = 'fallback'), code
       ) AS label,
       bool_or(kind = 'list') AS is_listed,
       count(*) FILTER (kind = 'accommodation') AS accommodation_facts,
       count(*) FILTER (kind = 'demographics') AS demographics_facts,
       count(*) FILTER (kind = 'revenue') AS revenue_facts
FROM mentions
GROUP BY dimension_name, code
HAVING bool_or(kind <> 'fallback')
