-- The fallback label of each age group.
SELECT * FROM (VALUES
    ('Y_GE44', 'From 44 years and over'),
    ('Y16T44', 'From 16 to 44 years'),
    ('_T', 'Total')
) AS ages (code, fallback)
