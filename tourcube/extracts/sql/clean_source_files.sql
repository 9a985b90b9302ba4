-- uses: ingest_with_fallback, normalize_source_headers
WITH accepted AS (
    SELECT file_id, list(clean_name ORDER BY field_no) AS names
    FROM normalize_source_headers
    GROUP BY file_id
    HAVING NOT bool_or(collides)
       AND count(*) FILTER (clean_name IN ('obs_value', 'time_period_code')) = 2
), picked AS (
    SELECT file_id, line_no, dataset, list_transform(
        ['territorio', 'territorio_code', 'pais_residencia', 'pais_residencia_code',
         'tipo_alojamiento_code', 'sexo_code', 'edad_code', 'nivel_ingresos_code', 'medidas_code',
         'time_period_code', 'obs_value'],
        lambda name: nullif(fields[list_position(names, name)], '')
    ) AS texts
    FROM ingest_with_fallback JOIN accepted USING (file_id) JOIN usable_lines USING (file_id)
    WHERE line_no > 1 AND NOT is_open
), typed AS (
    SELECT *, list_transform(
        [texts[11]] || coalesce(string_split(texts[10], '-Q'), []),
        lambda text: try_cast(regexp_extract(text, '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1) AS bigint)
    ) AS numbers
    FROM picked
    WHERE texts[11] IS NOT NULL
)
SELECT file_id, line_no, dataset, texts[1] AS territorio, texts[2] AS territorio_code,
       texts[3] AS pais_residencia, texts[4] AS pais_residencia_code,
       texts[5] AS tipo_alojamiento_code, texts[6] AS sexo_code, texts[7] AS edad_code,
       texts[8] AS nivel_ingresos_code, texts[9] AS medidas_code, texts[10] AS time_period_code,
       CASE WHEN numbers[2] BETWEEN 1000 AND 9999 AND numbers[3] BETWEEN 1 AND 4
            THEN make_date(numbers[2], numbers[3] * 3 - 2, 1) END AS period_date,
       numbers[1] AS obs_value
FROM typed
