-- uses: quarterly_series
WITH usable AS (
    SELECT * FROM quarterly_series
    WHERE year NOT IN (2020, 2021)
    WINDOW whole_year AS (PARTITION BY territory_code, country_code, year)
    QUALIFY count(*) OVER whole_year = 4 AND sum(tourists) OVER whole_year > 0
), seasons AS (
    SELECT territory_code, country_code, quarter, count(*) AS years_used, sum(tourists) AS level
    FROM usable
    GROUP BY ALL
)
SELECT * EXCLUDE (level), 4 * level / sum(level) OVER series AS seasonal_index,
       row_number() OVER (series ORDER BY level DESC, quarter) = 1 AS is_peak
FROM seasons
WINDOW series AS (PARTITION BY territory_code, country_code)
