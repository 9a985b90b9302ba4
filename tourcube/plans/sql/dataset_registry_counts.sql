SELECT 'tourist_accommodations' AS dataset, count(*) AS row_count
FROM tourist_accommodations WHERE obs_value <> ''
UNION ALL SELECT 'tourist_age_sex', count(*) FROM tourist_age_sex WHERE obs_value <> ''
UNION ALL SELECT 'tourist_revenue', count(*) FROM tourist_revenue WHERE obs_value <> ''
