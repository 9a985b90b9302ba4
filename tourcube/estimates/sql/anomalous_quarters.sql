-- uses: quarterly_series
WITH points AS (
    SELECT territory_code, country_code, now.period_date, now.tourists,
           before.tourists AS previous_tourists, ln(now.tourists / before.tourists) AS growth
    FROM quarterly_series now
    JOIN quarterly_series before USING (territory_code, country_code, quarter)
    WHERE before.year = now.year - 1 AND least(now.tourists, before.tourists) >= 100
), centred AS (
    SELECT *, growth - median(growth) OVER (PARTITION BY period_date) AS excess FROM points
)
SELECT * EXCLUDE (growth, excess),
       excess / nullif(1.4826 * median(abs(excess)) OVER (PARTITION BY period_date), 0) AS score
FROM centred
QUALIFY abs(score) > 3.5
