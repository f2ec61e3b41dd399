SELECT tail_number, sum(air_time) / 60 AS air_hours, count(DISTINCT flight_date) AS active_days,
       air_hours / active_days AS hours_per_active_day
FROM ops_flights
WHERE tail_number IS NOT NULL AND cancelled IS NOT TRUE
GROUP BY tail_number
