-- uses: mart_tourists_by_accommodation
WITH steps AS (
    SELECT territory_code, country_code, period_date,
           lag(period_date) OVER (PARTITION BY territory_code, country_code ORDER BY period_date)
               AS previous
    FROM mart_tourists_by_accommodation
)
SELECT territory_code, country_code, (previous + INTERVAL 3 MONTH)::date AS gap_start,
       (period_date - INTERVAL 3 MONTH)::date AS gap_end,
       date_diff('quarter', previous, period_date) - 1 AS missing_quarters
FROM steps
WHERE missing_quarters > 0
