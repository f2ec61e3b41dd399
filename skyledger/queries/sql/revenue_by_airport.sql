WITH outbound AS (
    SELECT origin AS code, count(*) AS seats, sum(ticket_price) AS revenue
    FROM bookings JOIN ops_flights USING (flight_id)
    GROUP BY code
), inbound AS (
    SELECT dest AS code, count(*) AS seats, sum(ticket_price) AS revenue
    FROM bookings JOIN ops_flights USING (flight_id)
    GROUP BY code
)
SELECT code AS airport_code, name AS airport_name,
       coalesce(outbound.seats, 0) AS outbound_bookings,
       coalesce(outbound.revenue, 0)::DECIMAL(20, 2) AS outbound_revenue,
       coalesce(inbound.seats, 0) AS inbound_bookings,
       coalesce(inbound.revenue, 0)::DECIMAL(20, 2) AS inbound_revenue
FROM outbound FULL JOIN inbound USING (code) LEFT JOIN airport_source USING (code)
