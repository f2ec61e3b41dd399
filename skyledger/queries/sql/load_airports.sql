SELECT code AS airport_code, name AS airport_name, city, subd AS state,
       TRY_CAST(lat::VARCHAR AS DECIMAL(9, 6)) AS latitude,
       TRY_CAST(lon::VARCHAR AS DECIMAL(9, 6)) AS longitude
FROM airport_source
WHERE country = 'US'
