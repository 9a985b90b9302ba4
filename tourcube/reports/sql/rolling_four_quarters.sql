-- uses: quarterly_series
SELECT territory_code, country_code, now.period_date, now.tourists,
       sum(past.tourists)::bigint AS rolling_tourists, count(*) AS quarters_present,
       (sum(past.tourists) FILTER (past.year = now.year))::bigint AS year_to_date
FROM quarterly_series now JOIN quarterly_series past USING (territory_code, country_code)
WHERE past.period_date BETWEEN now.period_date - INTERVAL 9 MONTH AND now.period_date
GROUP BY ALL
