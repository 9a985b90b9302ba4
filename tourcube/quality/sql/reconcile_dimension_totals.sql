-- uses: dataset_cells
WITH coded AS (
    SELECT * FROM dataset_cells
    WHERE dataset = 'tourist_accommodations'
      AND territory_code || country_code || code_1 || time_period_code IS NOT NULL
), lines AS (
    SELECT 'type' AS summed_over, country_code AS other_code, code_1 AS summed, * FROM coded
    UNION ALL SELECT 'country', code_1, country_code, * FROM coded
)
SELECT summed_over, territory_code, time_period_code, other_code,
       (sum(obs_value) FILTER (summed = '_T'))::bigint AS published_total,
       coalesce(sum(obs_value) FILTER (summed <> '_T'), 0)::bigint AS member_sum,
       published_total - member_sum AS difference,
       count(*) FILTER (summed <> '_T' AND obs_value IS NULL) AS blank_members
FROM lines
GROUP BY summed_over, territory_code, time_period_code, other_code
HAVING difference <> 0
