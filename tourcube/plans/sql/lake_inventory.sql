-- What a reader finds in the lake's two zones.
-- uses: transform_all_datasets
SELECT 'processed' AS zone, dataset, year, row_count FROM transform_all_datasets
UNION ALL SELECT 'raw', 'tourist_accommodations', NULL, count(*) FROM tourist_accommodations
UNION ALL SELECT 'raw', 'tourist_age_sex', NULL, count(*) FROM tourist_age_sex
UNION ALL SELECT 'raw', 'tourist_revenue', NULL, count(*) FROM tourist_revenue
