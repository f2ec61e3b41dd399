SELECT class_id, (flight_date - booking_date)::INTEGER AS lead_days, count(*) AS total_bookings,
       (round(sum(100 * ticket_price) / count(*)) / 100)::DECIMAL(8, 2) AS average_ticket_price,
       sum(count(*)) OVER (PARTITION BY class_id ORDER BY lead_days DESC)
           / sum(count(*)) OVER (PARTITION BY class_id) AS booked_share
FROM bookings JOIN ops_flights USING (flight_id)
GROUP BY class_id, lead_days
