-- uses: mart_tourists_by_accommodation
SELECT territory_code, country_code, year,
       sum(if(category = 'Hotel', n, 0))::bigint AS hotel,
       sum(if(category = 'Apartment / villa', n, 0))::bigint AS apartment_villa,
       sum(if(category = 'Private rental', n, 0))::bigint AS private_rental,
       sum(if(category = 'Free accommodation', n, 0))::bigint AS free_accommodation,
       sum(if(category = 'Other', n, 0))::bigint AS other,
       sum(if(category IS NULL, n, 0))::bigint AS unmapped,
       sum(n)::bigint AS tourists
FROM (
    SELECT *, accommodation_category AS category, total_tourists AS n
    FROM mart_tourists_by_accommodation
)
GROUP BY ALL
