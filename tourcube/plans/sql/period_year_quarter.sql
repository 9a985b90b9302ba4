-- uses: observations
SELECT time_period_code, year, quarter, count(*) AS row_count
FROM observations WHERE dataset = 'tourist_accommodations'
GROUP BY ALL
