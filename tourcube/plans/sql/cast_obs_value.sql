SELECT obs_value AS text,
       try_cast(regexp_extract(obs_value, '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1) AS bigint)
           AS obs_value
FROM tourist_accommodations
