-- uses: mart_tourists_by_accommodation, mart_tourists_by_demographics
WITH failures AS (
    SELECT 'mart_tourists_by_accommodation' AS model,
           count(*) FILTER (territory_code IS NULL) AS null_territory,
           count(*) FILTER (territory_name IS NULL OR country_name IS NULL) AS null_label,
           count(*) FILTER (total_tourists < 0) AS negative_total,
           count(*) FILTER (twins > 1) AS split_cell,
           count(*) FILTER (accommodation_category IS NULL) AS unmapped_code
    FROM (
        SELECT *, count(*) OVER (
            PARTITION BY period_date, territory_code, country_code, accommodation_type_code
        ) AS twins
        FROM mart_tourists_by_accommodation
    )
    UNION ALL
    SELECT 'mart_tourists_by_demographics',
           count(*) FILTER (territory_code IS NULL),
           count(*) FILTER (territory_name IS NULL OR country_name IS NULL OR sex IS NULL),
           count(*) FILTER (total_tourists < 0),
           count(*) FILTER (twins > 1),
           count(*) FILTER (age_group_code NOT IN ('Y16T44', 'Y_GE44'))
    FROM (
        SELECT *, count(*) OVER (
            PARTITION BY period_date, territory_code, country_code, sex_code, age_group_code
        ) AS twins
        FROM mart_tourists_by_demographics
    )
)
SELECT *, failing_rows = 0 AS passed
FROM failures UNPIVOT (failing_rows FOR check_name IN (COLUMNS(* EXCLUDE (model))))
