-- uses: release_statements
SELECT territory_code, country_code, accommodation_type_code, time_period_code,
       (row_number() OVER in_order)::integer AS version_no, obs_value AS tourists,
       published_at AS valid_from, lead(published_at) OVER in_order AS valid_to
FROM release_statements
WHERE is_first OR obs_value IS DISTINCT FROM previous
WINDOW in_order AS (PARTITION BY cell ORDER BY published_at)
