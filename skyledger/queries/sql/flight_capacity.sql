SELECT flight_id, flight_date, distance, cancelled, coalesce(seat_capacity, 150) AS seats
FROM ops_flights LEFT JOIN aircraft USING (tail_number)
