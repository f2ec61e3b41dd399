SELECT origin, dest, count(*) AS total_bookings,
       (round(sum(100 * ticket_price) / count(*)) / 100)::DECIMAL(8, 2) AS average_ticket_price,
       min(ticket_price) AS lowest_ticket_price,
       max(ticket_price) AS highest_ticket_price
FROM bookings JOIN ops_flights USING (flight_id)
GROUP BY origin, dest
