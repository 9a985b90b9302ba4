-- uses: dimension_members
WITH listed AS (
    SELECT dimension_name, code FROM code_lists WHERE dimension_name <> 'TERRITORIO'
    UNION SELECT 'TERRITORIO', territory_code FROM territories
), counted AS (
    SELECT dataset, dimension_name, nullif(code, '') AS code, count(*) AS row_count
    FROM dimension_members GROUP BY ALL
)
SELECT counted.*, meant.code AS likely_code
FROM counted
ANTI JOIN listed USING (dimension_name, code)
LEFT JOIN listed meant
    ON meant.dimension_name = counted.dimension_name AND meant.code = upper(trim(counted.code, ' '))
