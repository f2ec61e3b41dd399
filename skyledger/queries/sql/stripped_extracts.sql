SELECT nullif(regexp_replace(COLUMNS(*), '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g'), '')
FROM flight_extracts
