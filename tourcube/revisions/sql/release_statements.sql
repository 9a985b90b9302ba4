-- The last word of each release on each cell, with the one before it.
-- uses: release_records
SELECT *, lag(obs_value) OVER in_order AS previous, row_number() OVER in_order = 1 AS is_first
FROM (
    SELECT * FROM release_records
    WHERE cell IS NOT NULL
    QUALIFY record_id = max(record_id) OVER (PARTITION BY cell, published_at)
)
WINDOW in_order AS (PARTITION BY cell ORDER BY published_at)
