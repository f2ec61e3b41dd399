SELECT min(booking_id) AS first_booking_id,
       flight_id, customer_id, class_id, ticket_price, booking_date,
       count(*) AS copies,
       (sum(ticket_price) - ticket_price)::DECIMAL(20, 2) AS surplus_revenue
FROM bookings
GROUP BY flight_id, customer_id, class_id, ticket_price, booking_date
HAVING copies > 1
