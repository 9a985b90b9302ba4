-- uses: observations
SELECT quarter, MAP {1: 1, 2: 4, 3: 7, 4: 10}[quarter] AS month, count(*) AS row_count
FROM observations WHERE dataset = 'tourist_accommodations'
GROUP BY ALL
