-- uses: build_flight_economics
WITH routes AS (
    SELECT route, origin_airport, destination_airport, count(*) AS total_flights,
           sum(estimated_profit)::DECIMAL(20, 2) AS total_profit,
           sum(passengers) AS carried,
           nullif(sum(seat_capacity), 0) AS seats,
           sum(ticket_revenue - 22 * passengers) AS contribution
    FROM build_flight_economics
    WHERE distance IS NOT NULL
    GROUP BY route, origin_airport, destination_airport
)
SELECT * EXCLUDE (carried, seats, contribution),
       carried / seats AS load_factor,
       if(contribution > 0, (contribution - total_profit) / contribution * carried / seats, NULL)
           AS break_even_load_factor
FROM routes
