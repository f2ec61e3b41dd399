SELECT reporting_airline, count(*) AS total_flights,
       avg(dep_delay_minutes) AS average_departure_delay,
       avg(arr_delay_minutes) AS average_arrival_delay,
       avg((arr_delay_minutes >= 15)::INTEGER) AS late_rate
FROM ops_flights
GROUP BY reporting_airline
