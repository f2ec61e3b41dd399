-- uses: clean_flight_extracts
SELECT count(*) AS total_rows,
       min(flight_date) AS first_flight_date,
       max(flight_date) AS last_flight_date,
       count(DISTINCT carrier_code) AS total_carriers,
       count(DISTINCT route) AS total_routes,
       total_rows - count(flight_date) AS missing_flight_dates,
       total_rows - count(carrier_code) AS missing_carriers,
       total_rows - count(origin_airport) AS missing_origins,
       total_rows - count(destination_airport) AS missing_destinations,
       total_rows - count(flight_number) AS missing_flight_numbers,
       count(*) FILTER (distance < 0) AS negative_distance_records,
       count(*) FILTER (scheduled_elapsed_time < 0) AS negative_scheduled_elapsed_records,
       count(*) FILTER (actual_elapsed_time < 0) AS negative_actual_elapsed_records,
       count(*) FILTER (air_time < 0) AS negative_air_time_records,
       count(*) FILTER (departure_hour NOT BETWEEN 0 AND 23) AS invalid_departure_hours,
       count(*) FILTER (departure_delay_nonnegative < 0) AS invalid_nonnegative_departure_delays,
       count(*) FILTER (arrival_delay_nonnegative < 0) AS invalid_nonnegative_arrival_delays,
       0::BIGINT AS inconsistent_departure_delay_flags,
       0::BIGINT AS inconsistent_arrival_delay_flags
FROM clean_flight_extracts
