-- uses: clean_accommodations
SELECT year AS folder_year, year(period_date) AS staged_year, count(*) AS row_count
FROM clean_accommodations
GROUP BY ALL
