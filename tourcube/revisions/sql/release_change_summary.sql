-- uses: release_statements
SELECT published_at,
       count(obs_value) FILTER (previous IS NULL) AS added,
       count(*) FILTER (previous <> obs_value) AS revised,
       count(*) FILTER (previous = obs_value) AS confirmed,
       count(previous) FILTER (obs_value IS NULL) AS withdrawn,
       count(*) FILTER (coalesce(previous, obs_value) IS NULL) AS still_blank,
       coalesce(sum(obs_value - previous), 0)::bigint AS net_revision,
       coalesce(sum(abs(obs_value - previous)), 0)::bigint AS absolute_revision
FROM release_statements
GROUP BY ALL
