-- The fallback label and the category of each accommodation type.
SELECT * FROM (VALUES
    ('HOTEL_ESTRELLAS_5', '5-star hotel', 'Hotel'),
    ('HOTEL_ESTRELLAS_4', '4-star hotel', 'Hotel'),
    ('HOTEL_ESTRELLAS_S1', '1-3 star hotel', 'Hotel'),
    ('APARTAMENTO_VILLA', 'Apartment / villa', 'Apartment / villa'),
    ('VIVIENDA_HABITACION_ALQUILADA_PARTICULAR', 'Private rental room', 'Private rental'),
    ('VIVIENDA_GRATUITA', 'Free accommodation', 'Free accommodation'),
    ('_T', 'Total', NULL),
    ('_O', 'Other', 'Other')
) AS types (code, fallback, category)
