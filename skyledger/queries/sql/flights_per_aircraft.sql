SELECT tail_number, count(*) AS operated_flights, sum(distance)::DECIMAL(18, 1) AS total_miles
FROM ops_flights
WHERE tail_number IS NOT NULL AND cancelled IS NOT TRUE
GROUP BY tail_number
