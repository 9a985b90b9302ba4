-- uses: growth_contribution, leaf_territories
WITH rated AS (
    SELECT *,
           sum(tourists) OVER every / nullif(sum(previous_tourists) OVER every, 0) AS overall,
           sum(tourists) OVER market / nullif(sum(previous_tourists) OVER market, 0) AS of_market
    FROM growth_contribution SEMI JOIN leaf_territories USING (territory_code)
    WINDOW every AS (PARTITION BY year), market AS (PARTITION BY year, country_code)
), summed AS (
    SELECT territory_code, year, sum(tourists - previous_tourists)::bigint AS change,
           sum(previous_tourists * (overall - 1)) AS overall_effect,
           sum(previous_tourists * (coalesce(of_market, overall) - overall)) AS mix_effect
    FROM rated
    GROUP BY ALL
)
SELECT *, change - overall_effect - mix_effect AS own_effect FROM summed
