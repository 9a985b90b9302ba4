-- The downloads that worked and the backups that exist, cut into lines.
SELECT *, regexp_split_to_array(regexp_replace(csv_text, '^\x{FEFF}', ''), '\r?\n') AS lines
FROM source_files
WHERE csv_text IS NOT NULL AND (origin = 'backup' OR (origin = 'fresh' AND http_status < 400))
