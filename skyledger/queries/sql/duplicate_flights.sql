SELECT min(flight_id) AS first_flight_id, max(flight_id) AS last_flight_id,
       flight_date, reporting_airline, flight_number, origin, dest, crs_dep_time,
       count(*) AS copies,
       count(DISTINCT (tail_number, dep_time, dep_delay_minutes, crs_arr_time, arr_time,
                       arr_delay_minutes, cancelled, cancellation_code, diverted, distance,
                       air_time, crs_elapsed_time, actual_elapsed_time)) AS versions
FROM ops_flights
GROUP BY ALL
HAVING copies > 1
