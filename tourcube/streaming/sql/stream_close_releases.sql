-- uses: release_records
SELECT published_at, territory_code, count(*) FILTER (on_time) AS on_time_records,
       count(*) FILTER (NOT on_time) AS late_records,
       max(received_at) FILTER (on_time) AS last_on_time_at
FROM (SELECT *, received_at <= published_at + INTERVAL 7 DAY AS on_time FROM release_records)
GROUP BY ALL
