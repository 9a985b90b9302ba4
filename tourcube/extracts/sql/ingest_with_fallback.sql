-- uses: usable_copies
WITH best AS (
    SELECT DISTINCT ON (dataset, file_name) dataset, file_name, origin, file_id,
           strlen(csv_text) AS size_bytes
    FROM usable_copies
    ORDER BY origin = 'fresh' DESC, fetched_at DESC, file_id DESC
)
SELECT dataset, file_name, coalesce(origin, 'missing') AS outcome, file_id, size_bytes
FROM (SELECT DISTINCT dataset, file_name FROM source_files)
LEFT JOIN best USING (dataset, file_name)
