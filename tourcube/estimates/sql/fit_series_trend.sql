-- uses: trend_points
SELECT territory_code, country_code, count(*) AS points, exp(max(slope)) AS growth_factor,
       exp(sqrt(avg(residual ** 2))) AS error_factor
FROM trend_points
GROUP BY ALL
