-- uses: release_records
WITH cells AS (
    SELECT period_date,
           first(obs_value ORDER BY published_at, record_id DESC) AS initial,
           first(obs_value ORDER BY published_at DESC, record_id DESC) AS latest
    FROM release_records
    WHERE cell IS NOT NULL AND period_date IS NOT NULL
      AND country_code <> '_T' AND accommodation_type_code <> '_T'
    GROUP BY cell, period_date
)
SELECT period_date, count(*) AS cells,
       count(*) FILTER (latest > initial) AS revised_up,
       count(*) FILTER (latest < initial) AS revised_down,
       100 * sum(latest - initial) / nullif(sum(initial), 0) AS net_revision_pct,
       100 * sum(abs(latest - initial)) / nullif(sum(initial), 0) AS absolute_revision_pct
FROM cells
WHERE initial IS NOT NULL AND latest IS NOT NULL
GROUP BY period_date
