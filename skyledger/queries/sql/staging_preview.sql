-- uses: clean_flight_extracts
SELECT (row_number() OVER (ORDER BY flight_date, carrier_code, flight_number, record))::INTEGER
           AS row_position,
       *
FROM clean_flight_extracts AS record
QUALIFY row_position <= 25
