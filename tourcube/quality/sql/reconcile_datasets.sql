-- uses: dataset_cells
SELECT territory_code, country_code, period_date,
       max(obs_value) FILTER (dataset = 'tourist_accommodations') AS accommodation_total,
       max(obs_value) FILTER (dataset = 'tourist_age_sex' AND code_2 = '_T') AS age_sex_total,
       max(obs_value) FILTER (dataset = 'tourist_revenue' AND code_2 = 'TURISTAS') AS revenue_total,
       greatest(accommodation_total, age_sex_total, revenue_total)
           - least(accommodation_total, age_sex_total, revenue_total) AS spread
FROM dataset_cells
WHERE code_1 = '_T' AND country_code <> '_O'
  AND territory_code IS NOT NULL AND period_date IS NOT NULL
GROUP BY territory_code, country_code, period_date
HAVING list_count([accommodation_total, age_sex_total, revenue_total]) >= 2
