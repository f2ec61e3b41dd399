WITH findings(finding, ticket_price) AS (
    SELECT 'cancelled_flight', ticket_price
    FROM bookings JOIN ops_flights USING (flight_id) WHERE cancelled
    UNION ALL
    SELECT 'booked_after_flight', ticket_price
    FROM bookings JOIN ops_flights USING (flight_id) WHERE booking_date > flight_date
    UNION ALL
    SELECT 'booked_before_signup', ticket_price
    FROM bookings JOIN customers USING (customer_id) WHERE booking_date < signup_date
    UNION ALL
    SELECT 'no_positive_price', ticket_price FROM bookings WHERE ticket_price <= 0
)
SELECT finding, count(*) AS total_bookings, sum(ticket_price)::DECIMAL(20, 2) AS total_revenue
FROM findings
GROUP BY finding
