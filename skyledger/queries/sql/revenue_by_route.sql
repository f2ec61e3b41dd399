SELECT origin, dest,
       sum(ticket_price)::DECIMAL(20, 2) AS total_revenue,
       count(DISTINCT booking_id) AS total_bookings,
       (rank() OVER (ORDER BY total_revenue DESC))::INTEGER AS revenue_rank
FROM bookings JOIN ops_flights USING (flight_id)
GROUP BY origin, dest
