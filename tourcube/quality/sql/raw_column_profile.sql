WITH fields AS (
    SELECT 'tourist_accommodations' AS dataset, *
    FROM tourist_accommodations UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'tourist_age_sex', *
    FROM tourist_age_sex UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'tourist_revenue', *
    FROM tourist_revenue UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
), declared AS (
    SELECT 'tourist_accommodations' AS dataset, column_name FROM (DESCRIBE tourist_accommodations)
    UNION ALL SELECT 'tourist_age_sex', column_name FROM (DESCRIBE tourist_age_sex)
    UNION ALL SELECT 'tourist_revenue', column_name FROM (DESCRIBE tourist_revenue)
)
SELECT dataset, column_name, count(fields.dataset) AS row_count,
       count(fields.dataset) - count(text) AS null_count,
       count(*) FILTER (regexp_full_match(text, ' *')) AS blank_count,
       count(DISTINCT text) AS distinct_count, max(length(text)) AS max_length
FROM declared LEFT JOIN fields USING (dataset, column_name)
GROUP BY ALL
