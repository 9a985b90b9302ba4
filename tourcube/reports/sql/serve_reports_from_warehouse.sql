-- uses: share_by_category_selectors, age_group_years_for_sex, market_area_totals
-- uses: spend_per_tourist, market_profile
SELECT report, year, item, count(*) AS row_count, sum(tourists)::bigint AS tourists
FROM (
    SELECT 'accommodation_chart' AS report, year, accommodation_category AS item, tourists
    FROM share_by_category_selectors
    WHERE year = 2024 AND country_name = 'Veldrunia'
    UNION ALL SELECT 'age_chart', year, age_group, tourists FROM age_group_years_for_sex
    UNION ALL SELECT 'market_area_totals', year, area_code, tourists FROM market_area_totals
    UNION ALL SELECT 'spend_per_tourist', year, income_level_code, tourists FROM spend_per_tourist
    UNION ALL SELECT 'market_profile', year, country_code, tourists FROM market_profile
)
GROUP BY report, year, item
