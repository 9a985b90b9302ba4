-- uses: clean_revenue
SELECT 'tourist_revenue' AS table_name, count(*) AS row_count FROM clean_revenue
