-- uses: readable_extracts
SELECT fl_date AS flight_date, op_unique_carrier AS carrier_code, tail_num AS tail_number,
       op_carrier_fl_num AS flight_number, origin_airport_id, origin AS origin_airport,
       dest_airport_id AS destination_airport_id, dest AS destination_airport,
       crs_dep_time AS scheduled_departure_time, dep_time AS actual_departure_time,
       dep_delay AS departure_delay, dep_delay_new AS departure_delay_nonnegative,
       crs_arr_time AS scheduled_arrival_time, arr_time AS actual_arrival_time,
       arr_delay AS arrival_delay, arr_delay_new AS arrival_delay_nonnegative,
       (abs(cancelled) >= 1) IS TRUE AS cancelled, cancellation_code,
       (abs(diverted) >= 1) IS TRUE AS diverted,
       crs_elapsed_time AS scheduled_elapsed_time, actual_elapsed_time, air_time, distance,
       origin || '-' || dest AS route,
       floor(crs_dep_time / 100)::INTEGER AS departure_hour,
       (arr_delay >= 15) IS TRUE AS is_arrival_delayed_15,
       (dep_delay >= 15) IS TRUE AS is_departure_delayed_15
FROM readable_extracts
