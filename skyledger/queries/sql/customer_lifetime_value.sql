SELECT customer_id, loyalty_tier, count(booking_id) AS total_bookings,
       coalesce(sum(ticket_price), 0)::DECIMAL(20, 2) AS total_spend,
       min(booking_date) AS first_booking_date, max(booking_date) AS last_booking_date
FROM customers LEFT JOIN bookings USING (customer_id)
GROUP BY customer_id, loyalty_tier
