WITH RECURSIVE walk AS (
    SELECT territory_code, territory_code AS ancestor_code, parent_code, [territory_code] AS seen
    FROM territories
    UNION ALL
    SELECT walk.territory_code, up.territory_code, up.parent_code, seen || [up.territory_code]
    FROM walk JOIN territories up ON up.territory_code = walk.parent_code
    WHERE NOT list_contains(seen, up.territory_code)
)
SELECT territory_code, ancestor_code, (len(seen) - 1)::integer AS distance,
       max(ancestor_code) FILTER (parent_code IS NULL) OVER (PARTITION BY territory_code)
           AS root_code
FROM walk
