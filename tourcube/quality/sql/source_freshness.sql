-- uses: dataset_cells
WITH reported AS (
    SELECT DISTINCT dataset, territory_code, if(obs_value IS NULL, NULL, period_date) AS day
    FROM dataset_cells
    WHERE territory_code IS NOT NULL
), days AS (
    SELECT dataset, day, count(*) AS figures,
           date_diff('quarter', day, lead(day) OVER (PARTITION BY dataset ORDER BY day)) AS pause
    FROM reported
    WHERE day IS NOT NULL
    GROUP BY dataset, day
), eras AS (
    SELECT days.dataset, ends.day AS as_of, sum(days.figures) AS figures
    FROM days
    ASOF JOIN (FROM days WHERE pause IS NULL OR pause > 40) ends
        ON days.dataset = ends.dataset AND days.day <= ends.day
    GROUP BY ALL
)
SELECT dataset, territory_code, as_of,
       min(day) FILTER (day <= as_of) AS first_date, max(day) FILTER (day <= as_of) AS last_date,
       date_diff('quarter', last_date, as_of) AS quarters_behind,
       count(*) FILTER (day > as_of) AS later_quarters
FROM reported
LEFT JOIN (SELECT DISTINCT ON (dataset) * FROM eras ORDER BY figures DESC, as_of) USING (dataset)
GROUP BY dataset, territory_code, as_of
