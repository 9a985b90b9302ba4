-- uses: dimension_members
SELECT dimension_name, code, label, count(*) AS row_count,
       row_number() OVER (same_code ORDER BY count(*) DESC, label) = 1 AS is_preferred
FROM dimension_members
WHERE code <> '' AND label <> ''
GROUP BY dimension_name, code, label
WINDOW same_code AS (PARTITION BY dimension_name, code)
QUALIFY count(*) OVER same_code > 1
