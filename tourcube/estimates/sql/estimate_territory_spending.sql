-- uses: mart_tourists_by_accommodation, spend_per_tourist, territory_ancestry
WITH own AS (
    SELECT territory_code AS ancestor_code, year, sum(spend) AS money, sum(tourists) AS persons
    FROM spend_per_tourist
    WHERE territory_code IS NOT NULL
    GROUP BY ALL
    HAVING money > 0 AND persons > 0
), visits AS (
    SELECT territory_code, year, sum(total_tourists)::bigint AS tourists
    FROM mart_tourists_by_accommodation
    WHERE territory_code IS NOT NULL
    GROUP BY ALL
), nearest AS (
    SELECT DISTINCT ON (territory_code, year) territory_code, year, ancestor_code,
           money / persons AS near_rate
    FROM (
        SELECT territory_code, ancestor_code, distance FROM territory_ancestry
        UNION SELECT territory_code, territory_code, 0 FROM visits
    ) JOIN own USING (ancestor_code)
    ORDER BY distance
)
SELECT territory_code, year, tourists, ancestor_code AS rate_territory_code,
       coalesce(near_rate, pooled_rate) AS rate, tourists * rate AS estimated_spend
FROM visits
LEFT JOIN nearest USING (territory_code, year)
LEFT JOIN (SELECT year, sum(money) / sum(persons) AS pooled_rate FROM own GROUP BY ALL) USING (year)
