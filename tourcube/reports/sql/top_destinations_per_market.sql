-- uses: mart_tourists_by_accommodation, leaf_territories
WITH visits AS (
    SELECT country_code, year, territory_code, sum(total_tourists)::bigint AS tourists
    FROM mart_tourists_by_accommodation JOIN leaf_territories USING (territory_code)
    WHERE country_code <> '_O'
    GROUP BY ALL
)
SELECT country_code, year,
       (row_number() OVER (market ORDER BY tourists DESC, territory_code))::integer AS place,
       territory_code, tourists, 100 * tourists / nullif(sum(tourists) OVER market, 0) AS share_pct
FROM visits
WINDOW market AS (PARTITION BY country_code, year)
QUALIFY place <= 10
