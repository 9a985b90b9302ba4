SELECT file_id, dataset, file_name, strlen(csv_text) AS size_bytes, sha256(csv_text) AS sha256,
       fetched_at + INTERVAL 90 DAYS AS expires_at,
       expires_at > TIMESTAMP '2026-06-20 00:00:00' AS is_retained
FROM source_files
WHERE csv_text IS NOT NULL
