-- uses: tourists_over_time, territory_ancestry, leaf_territories
WITH published AS (
    SELECT territory_code, period_date, tourists AS published_tourists
    FROM tourists_over_time
    SEMI JOIN territories USING (territory_code)
    ANTI JOIN leaf_territories USING (territory_code)
), rolled_up AS (
    SELECT ancestor_code AS territory_code, period_date, sum(tourists)::bigint AS leaf_tourists,
           count(*) AS leaves
    FROM tourists_over_time
    JOIN leaf_territories USING (territory_code)
    JOIN territory_ancestry USING (territory_code)
    WHERE distance > 0
    GROUP BY ancestor_code, period_date
)
SELECT territory_code, period_date, published_tourists, leaf_tourists,
       coalesce(leaves, 0) AS reporting_leaves, published_tourists - leaf_tourists AS difference
FROM published FULL JOIN rolled_up USING (territory_code, period_date)
