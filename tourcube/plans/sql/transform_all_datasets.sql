-- uses: observations
SELECT dataset, year, count(*) AS row_count, count(*) - count(obs_value) AS unreadable_rows,
       sum(obs_value)::bigint AS value_sum
FROM observations
WHERE dataset <> 'accommodation_releases' AND value_text IS NOT NULL
GROUP BY ALL
