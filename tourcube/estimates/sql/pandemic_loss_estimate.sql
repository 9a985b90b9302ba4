-- uses: trend_points
WITH expected AS (
    SELECT territory_code, country_code, target AS year,
           sum(exp(ln(tourists) - residual + slope * (target - 2019))) AS expected
    FROM (SELECT *, unnest([2020, 2021])::bigint AS target FROM trend_points WHERE year = 2019)
    GROUP BY ALL HAVING count(*) = 4
), actual AS (
    SELECT territory_code, country_code, year, sum(tourists) AS actual
    FROM quarterly_series GROUP BY ALL
)
SELECT territory_code, year, count(*) AS series_count, sum(expected) AS expected_tourists,
       coalesce(sum(actual), 0)::bigint AS actual_tourists,
       100 * actual_tourists / expected_tourists AS retained_pct
FROM expected LEFT JOIN actual USING (territory_code, country_code, year)
GROUP BY territory_code, year
