-- The newest record of each cell.
-- uses: release_records
SELECT * FROM release_records
WHERE cell IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY cell ORDER BY published_at DESC, record_id DESC) = 1
