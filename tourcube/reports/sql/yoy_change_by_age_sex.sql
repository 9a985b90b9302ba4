-- uses: mart_tourists_by_demographics
WITH yearly AS (
    SELECT territory_code, sex_code, age_group_code, year, sum(total_tourists)::bigint AS tourists,
           100 * tourists / nullif(sum(tourists) OVER (PARTITION BY territory_code, year), 0)
               AS share_pct
    FROM mart_tourists_by_demographics
    GROUP BY territory_code, sex_code, age_group_code, year
)
SELECT now.* EXCLUDE (share_pct), before.tourists AS previous_tourists,
       100 * (now.tourists - before.tourists) / nullif(before.tourists, 0) AS change_pct,
       now.share_pct, now.share_pct - before.share_pct AS share_change
FROM yearly now
LEFT JOIN yearly before
    ON before.territory_code IS NOT DISTINCT FROM now.territory_code
    AND before.sex_code = now.sex_code AND before.age_group_code = now.age_group_code
    AND before.year = now.year - 1
