WITH sales AS (
    SELECT flight_id, coalesce(seat_capacity, 150) AS seats, booking_date,
           count(*) OVER (PARTITION BY flight_id ORDER BY booking_date) AS sold_by_then
    FROM bookings JOIN ops_flights USING (flight_id) LEFT JOIN aircraft USING (tail_number)
    WHERE cancelled IS NOT TRUE
)
SELECT flight_id, seats, count(*) AS seats_sold,
       min(booking_date) FILTER (100 * sold_by_then >= 85 * seats::BIGINT) AS nearly_full_date,
       seats_sold > seats AS is_oversold
FROM sales
GROUP BY flight_id, seats
