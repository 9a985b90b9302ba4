-- uses: revised_observations, clean_accommodations
SELECT year, count(*) AS row_count, sum(obs_value)::bigint AS value_sum
FROM (
    SELECT year, obs_value FROM clean_accommodations WHERE year IS DISTINCT FROM 2024
    UNION ALL
    SELECT year, obs_value FROM revised_observations WHERE year = 2024 AND value_text IS NOT NULL
)
GROUP BY ALL
