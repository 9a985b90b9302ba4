-- uses: mart_tourists_by_accommodation
WITH markets AS (
    SELECT territory_code, year, country_code, sum(total_tourists) AS n
    FROM mart_tourists_by_accommodation WHERE country_code <> '_O'
    GROUP BY ALL HAVING n > 0
), ranked AS (
    SELECT *, sum(n) OVER territory AS whole, sum(n) OVER largest_first AS covered,
           row_number() OVER largest_first AS place
    FROM markets
    WINDOW territory AS (PARTITION BY territory_code, year),
           largest_first AS (PARTITION BY territory_code, year ORDER BY n DESC, country_code)
)
SELECT territory_code, year, count(*) AS markets, sum(n)::bigint AS tourists,
       sum((n / whole) ** 2) AS concentration, arg_min(country_code, place) AS top_country_code,
       min(place) FILTER (100 * covered >= 80 * whole) AS markets_for_80_pct
FROM ranked
GROUP BY ALL
