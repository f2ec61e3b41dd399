SELECT customer_id, count(DISTINCT flight_id) AS distinct_flights, count(*) AS total_bookings
FROM bookings
GROUP BY customer_id
HAVING distinct_flights >= 2
