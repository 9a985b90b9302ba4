-- The listed territories that are nobody's parent.
SELECT territory_code FROM territories t
WHERE NOT EXISTS (SELECT 1 FROM territories child WHERE child.parent_code = t.territory_code)
