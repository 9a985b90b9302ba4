-- uses: quarterly_series
WITH yearly AS (
    SELECT territory_code, year, country_code, sum(tourists)::bigint AS n
    FROM quarterly_series GROUP BY ALL
), previous AS (
    SELECT territory_code, year + 1 AS year, country_code, n AS before FROM yearly
), wholes AS (
    SELECT territory_code, year, sum(before) AS whole
    FROM previous SEMI JOIN yearly USING (territory_code, year) GROUP BY ALL
), paired AS (
    SELECT territory_code, year, country_code,
           coalesce(n, 0) AS tourists, coalesce(before, 0) AS previous_tourists
    FROM yearly FULL JOIN previous USING (territory_code, year, country_code)
)
SELECT paired.*, 100 * (tourists - previous_tourists) / nullif(whole, 0) AS contribution_pct
FROM paired JOIN wholes USING (territory_code, year)
