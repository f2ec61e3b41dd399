-- uses: build_flights_table
SELECT flight_id, flight_date, carrier_code, flight_number, origin_airport, destination_airport,
       route, departure_delay, arrival_delay, cancelled, diverted,
       flight_year, flight_month, day_of_week_number, day_of_week_name
FROM build_flights_table
WHERE flight_id <= 25
