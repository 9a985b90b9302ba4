-- uses: observations
SELECT time_period_code, year, quarter, period_date
FROM observations WHERE dataset = 'tourist_accommodations'
