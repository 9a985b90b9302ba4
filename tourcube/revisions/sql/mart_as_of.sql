-- uses: newest_records
WITH states AS (
    SELECT 'now' AS state, * FROM newest_records
    UNION ALL
    SELECT 'then', * FROM release_records
    WHERE cell IS NOT NULL AND received_at < TIMESTAMP '2025-07-02 00:00:00'
    QUALIFY row_number() OVER (PARTITION BY cell ORDER BY published_at DESC, record_id DESC) = 1
)
SELECT territory_code, period_date,
       (sum(obs_value) FILTER (state = 'then'))::bigint AS tourists_then,
       (sum(obs_value) FILTER (state = 'now'))::bigint AS tourists_now,
       tourists_now - tourists_then AS revision
FROM states
WHERE obs_value IS NOT NULL AND period_date IS NOT NULL
  AND '_T' NOT IN (country_code, accommodation_type_code)
GROUP BY territory_code, period_date
