-- uses: stg_tourist_revenue, mart_tourists_by_accommodation, mart_tourists_by_demographics
SELECT 'tourism_staging' AS schema_name, 'stg_tourist_accommodations' AS model, 'view' AS kind,
       count(*) AS row_count, sum(tourists)::bigint AS tourists
FROM stg_tourist_accommodations
UNION ALL
SELECT 'tourism_staging', 'stg_tourist_age_sex', 'view', count(*), sum(tourists)::bigint
FROM stg_tourist_age_sex
UNION ALL
SELECT 'tourism_staging', 'stg_tourist_revenue', 'view', count(*), sum(tourists)::bigint
FROM stg_tourist_revenue
UNION ALL
SELECT 'tourism_mart', 'mart_tourists_by_accommodation', 'table', count(*),
       sum(total_tourists)::bigint
FROM mart_tourists_by_accommodation
UNION ALL
SELECT 'tourism_mart', 'mart_tourists_by_demographics', 'table', count(*),
       sum(total_tourists)::bigint
FROM mart_tourists_by_demographics
