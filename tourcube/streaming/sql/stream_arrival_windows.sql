-- uses: release_records
SELECT received_at::date::timestamp AS window_start, count(*) AS records,
       count(*) FILTER (received_at > published_at + INTERVAL 24 HOUR) AS late_records,
       count(*) - count(value_text) AS blank_records, min(published_at) AS oldest_published_at
FROM release_records
GROUP BY ALL
