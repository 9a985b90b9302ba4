-- uses: quarterly_series
WITH complete AS (
    SELECT territory_code, country_code, sum(tourists)::bigint AS tourists_2019
    FROM quarterly_series WHERE year = 2019 AND tourists > 0
    GROUP BY ALL HAVING count(*) = 4
), ratios AS (
    SELECT later.*, later.tourists / base.tourists AS ratio
    FROM quarterly_series later
    JOIN quarterly_series base USING (territory_code, country_code, quarter)
    WHERE base.year = 2019 AND later.year > 2019
), troughs AS (
    SELECT DISTINCT ON (territory_code, country_code)
           territory_code, country_code, period_date AS trough_date, ratio AS trough_ratio
    FROM ratios WHERE year <= 2021
    ORDER BY ratio, period_date
)
SELECT territory_code, country_code, tourists_2019, trough_date, trough_ratio,
       min(period_date) FILTER (period_date > trough_date AND ratio >= 1) AS recovered_date,
       arg_max(ratio, period_date) AS latest_ratio
FROM complete
JOIN troughs USING (territory_code, country_code)
JOIN ratios USING (territory_code, country_code)
GROUP BY ALL
