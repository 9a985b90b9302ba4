-- uses: normalize_source_headers
WITH accepted AS (
    SELECT file_id, list(clean_name ORDER BY field_no) AS names
    FROM normalize_source_headers
    GROUP BY file_id
    HAVING NOT bool_or(collides)
       AND count(*) FILTER (clean_name IN ('obs_value', 'time_period_code')) = 2
), ranked AS (
    SELECT dataset, file_name, file_id, names,
           row_number() OVER (ORDER BY origin = 'fresh' DESC, fetched_at DESC, file_id DESC) AS place
    FROM source_files JOIN accepted USING (file_id)
), picked AS (
    SELECT dataset, place, list_transform(
        ['territorio_code', 'pais_residencia_code', 'tipo_alojamiento_code', 'sexo_code',
         'edad_code', 'nivel_ingresos_code', 'medidas_code', 'time_period_code', 'obs_value'],
        lambda name: nullif(fields[list_position(names, name)], '')
    ) AS texts
    FROM (SELECT DISTINCT ON (dataset, file_name) * FROM ranked ORDER BY place)
    JOIN usable_lines USING (file_id)
    WHERE line_no > 1 AND line_text <> '' AND NOT is_open AND len(fields) = len(names)
), typed AS (
    SELECT *, place = min(place) OVER (PARTITION BY dataset, texts[1:8]) AS is_kept, list_transform(
        [texts[9]] || coalesce(string_split(texts[8], '-Q'), []),
        lambda text: try_cast(regexp_extract(text, '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1) AS bigint)
    ) AS numbers
    FROM picked
)
SELECT dataset, texts[1] AS territory_code,
       CASE WHEN numbers[2] BETWEEN 1000 AND 9999 AND numbers[3] BETWEEN 1 AND 4
            THEN make_date(numbers[2], numbers[3] * 3 - 2, 1) END AS period_date,
       count(texts[9]) FILTER (is_kept) AS loaded_rows,
       count(*) FILTER (NOT is_kept) AS superseded_rows,
       (sum(numbers[1]) FILTER (is_kept))::bigint AS value_sum
FROM typed
GROUP BY ALL
