-- uses: tourists_by_year_age_group
SELECT now.*, before.tourists AS previous_tourists,
       100 * (now.tourists - before.tourists) / nullif(before.tourists, 0) AS change_pct
FROM tourists_by_year_age_group now
LEFT JOIN tourists_by_year_age_group before
    ON before.age_group = now.age_group AND before.year = now.year - 1
