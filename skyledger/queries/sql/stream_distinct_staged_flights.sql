SELECT DISTINCT
       flightdate AS flight_date, reporting_airline,
       flight_number_reporting_airline AS flight_number, tail_number, origin, dest,
       crsdeptime AS crs_dep_time, deptime AS dep_time, depdelayminutes AS dep_delay_minutes,
       crsarrtime AS crs_arr_time, arrtime AS arr_time, arrdelayminutes AS arr_delay_minutes,
       cancelled = 1 AS cancelled, cancellationcode AS cancellation_code, diverted = 1 AS diverted,
       distance, airtime AS air_time, crselapsedtime AS crs_elapsed_time,
       actualelapsedtime AS actual_elapsed_time
FROM staging_flights
WHERE flightdate IS NOT NULL AND reporting_airline || origin || dest IS NOT NULL
