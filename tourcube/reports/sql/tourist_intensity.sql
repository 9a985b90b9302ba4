-- uses: mart_tourists_by_accommodation
SELECT *, rank() OVER (PARTITION BY year ORDER BY per_resident DESC) AS intensity_rank
FROM (
    SELECT year, territory_code, sum(total_tourists)::bigint AS tourists, residents,
           tourists / residents AS per_resident
    FROM mart_tourists_by_accommodation JOIN territories USING (territory_code)
    WHERE residents > 0
    GROUP BY year, territory_code, residents
)
