-- uses: penalized_flights
SELECT flight_id, flight_date, reporting_airline, tail_number, origin, dest,
       coalesce(seat_capacity, 150) AS seats,
       total_bookings,
       (round(10000 * total_bookings / nullif(seats, 0)) / 10000)::DECIMAL(14, 4) AS load_factor,
       revenue,
       (12000 + 15 * distance + 22 * total_bookings + penalty)::DECIMAL(20, 2) AS operating_cost,
       (revenue - operating_cost)::DECIMAL(20, 2) AS profit
FROM penalized_flights
JOIN (SELECT flight_id, count(*) AS total_bookings, sum(ticket_price)::DECIMAL(20, 2) AS revenue
      FROM bookings GROUP BY flight_id) USING (flight_id)
LEFT JOIN aircraft USING (tail_number)
WHERE cancelled IS NOT TRUE
