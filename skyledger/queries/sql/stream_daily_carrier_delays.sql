-- uses: clean_flight_extracts
SELECT flight_date, carrier_code, count(*) AS total_flights,
       count(*) FILTER (cancelled) AS cancellations,
       count(*) FILTER (arrival_delay >= 15) AS late_arrivals,
       (round(sum(100 * arrival_delay) / count(arrival_delay)) / 100)::DECIMAL(14, 2)
           AS average_arrival_delay
FROM clean_flight_extracts
WHERE flight_date IS NOT NULL AND carrier_code IS NOT NULL
GROUP BY flight_date, carrier_code
