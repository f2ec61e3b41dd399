SELECT count(*) AS total_flights,
       count(DISTINCT flight_id) AS distinct_flight_ids,
       min(flight_id) AS minimum_flight_id,
       max(flight_id) AS maximum_flight_id,
       coalesce(maximum_flight_id - minimum_flight_id + 1 - distinct_flight_ids, 0)
           AS unused_flight_ids,
       min(flight_date) AS first_flight_date,
       max(flight_date) AS last_flight_date,
       total_flights - count(flight_id) AS missing_flight_ids,
       total_flights - count(flight_date) AS missing_flight_dates,
       total_flights - count(carrier_code) AS missing_carriers,
       total_flights - count(origin_airport) AS missing_origins,
       total_flights - count(destination_airport) AS missing_destinations,
       total_flights - count(origin_airport || destination_airport) AS missing_routes
FROM flights
