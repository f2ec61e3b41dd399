SELECT *
FROM flights
WHERE carrier_code IN ('AA', 'DL', 'UA') AND year(flight_date) = 2024
  AND NOT (cancelled OR diverted)
