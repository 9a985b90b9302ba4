-- uses: mart_tourists_by_demographics
WITH yearly AS (
    SELECT territory_code, year,
           (sum(total_tourists) FILTER (age_group_code = 'Y16T44'))::bigint AS younger,
           (sum(total_tourists) FILTER (age_group_code = 'Y_GE44'))::bigint AS older
    FROM mart_tourists_by_demographics
    GROUP BY ALL
)
SELECT now.*, coalesce(before.younger <= before.older, false) AS is_switch
FROM yearly now
LEFT JOIN yearly before
    ON before.territory_code IS NOT DISTINCT FROM now.territory_code AND before.year = now.year - 1
WHERE now.younger > now.older
