-- uses: revised_observations, incremental_mart_refresh
SELECT table_name, period_date, count(*) AS row_count, sum(obs_value)::bigint AS value_sum
FROM (
    SELECT 'tourist_accommodations' AS table_name, period_date, obs_value
    FROM revised_observations
    WHERE value_text IS NOT NULL
    UNION ALL
    SELECT 'mart_tourists_by_accommodation', period_date, total_tourists
    FROM incremental_mart_refresh
)
GROUP BY ALL
