-- Every line of every usable copy, cut into fields.
-- uses: usable_copies
SELECT *, len(regexp_extract_all(line_text, '"')) % 2 = 1 AS is_open,
       list_transform(
           regexp_extract_all(',' || line_text, ',((?:"[^"]*(?:"|$)|[^",])*)', 1),
           lambda field: if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
       ) AS fields
FROM (
    SELECT file_id, generate_subscripts(lines, 1)::integer AS line_no, unnest(lines) AS line_text
    FROM usable_copies
)
