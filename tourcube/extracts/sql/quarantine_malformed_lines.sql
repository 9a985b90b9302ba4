-- uses: usable_lines
SELECT file_id, line.line_no,
       CASE WHEN line.is_open THEN 'open_quote'
            WHEN len(line.fields) < len(head.fields) THEN 'too_few_fields'
            WHEN len(line.fields) > len(head.fields) THEN 'too_many_fields' END AS reason,
       len(head.fields)::integer AS expected_fields, len(line.fields)::integer AS found_fields,
       line.line_text
FROM usable_lines line JOIN usable_lines head USING (file_id)
WHERE head.line_no = 1 AND line.line_no > 1 AND line.line_text <> '' AND reason IS NOT NULL
