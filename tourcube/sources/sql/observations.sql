-- Every row of the three datasets and of the releases, with its value and period read.
WITH stacked AS (
    SELECT 'tourist_accommodations' AS dataset, * FROM tourist_accommodations
    UNION ALL BY NAME SELECT 'tourist_age_sex' AS dataset, * FROM tourist_age_sex
    UNION ALL BY NAME SELECT 'tourist_revenue' AS dataset, * FROM tourist_revenue
    UNION ALL BY NAME SELECT 'accommodation_releases' AS dataset, * FROM accommodation_releases
), texts AS (
    SELECT record_id, published_at, received_at,
           nullif(COLUMNS(* EXCLUDE (record_id, published_at, received_at)), '')
    FROM stacked
), digits AS (
    SELECT *, list_transform(
        [obs_value] || coalesce(string_split(time_period_code, '-Q'), []),
        lambda text: regexp_extract(text, '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1)
    ) AS numbers
    FROM texts
), typed AS (
    SELECT * EXCLUDE (obs_value, numbers), obs_value AS value_text,
           try_cast(numbers[1] AS bigint) AS obs_value,
           try_cast(numbers[2] AS integer) AS year,
           try_cast(numbers[3] AS integer) AS quarter
    FROM digits
)
SELECT *, CASE WHEN year BETWEEN 1000 AND 9999 AND quarter BETWEEN 1 AND 4
               THEN make_date(year, quarter * 3 - 2, 1) END AS period_date
FROM typed
