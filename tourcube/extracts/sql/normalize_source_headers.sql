-- uses: usable_lines
WITH named AS (
    SELECT *,
           CASE WHEN NOT ends_with(raw_name, '#es') AND raw_name NOT IN (
               'CONFIDENCIALIDAD_OBSERVACION#en', 'NOTAS_OBSERVACION',
               'ESTADO_OBSERVACION#en', 'ESTADO_OBSERVACION_CODE'
           ) THEN replace(lower(trim(replace(raw_name, '#en', ''), ' ')), ' ', '_')
           END AS clean_name
    FROM (
        SELECT file_id, generate_subscripts(fields, 1)::integer AS field_no,
               unnest(fields) AS raw_name
        FROM usable_lines WHERE line_no = 1 AND line_text <> ''
    )
)
SELECT *, count(clean_name) OVER (PARTITION BY file_id, clean_name) > 1 AS collides FROM named
