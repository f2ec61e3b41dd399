SELECT date_trunc('week', booking_date)::DATE AS week_start, origin, dest,
       count(*) AS total_bookings, sum(ticket_price)::DECIMAL(20, 2) AS total_revenue
FROM bookings JOIN ops_flights USING (flight_id)
GROUP BY ALL
