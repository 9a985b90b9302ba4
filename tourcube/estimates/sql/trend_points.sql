-- The points that each trend is fitted to, with the slope and their residual.
-- uses: quarterly_series
WITH centred AS (
    SELECT *, ln(tourists) - avg(ln(tourists)) OVER season AS y, year - avg(year) OVER season AS x
    FROM quarterly_series
    WHERE tourists > 0 AND year NOT IN (2020, 2021)
    WINDOW season AS (PARTITION BY territory_code, country_code, quarter)
)
SELECT *, regr_slope(y, x) OVER series AS slope, y - slope * x AS residual
FROM centred
WINDOW series AS (PARTITION BY territory_code, country_code)
QUALIFY count(*) OVER series >= 12
