SELECT loyalty_tier, count(DISTINCT customer_id) AS members,
       count(DISTINCT bookings.customer_id) AS buyers, count(booking_id) AS total_bookings,
       coalesce(sum(ticket_price), 0)::DECIMAL(20, 2) AS total_spend,
       (round(100 * total_spend / members) / 100)::DECIMAL(20, 2) AS spend_per_member
FROM customers LEFT JOIN bookings USING (customer_id)
GROUP BY loyalty_tier
