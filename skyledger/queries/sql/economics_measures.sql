-- uses: build_flight_economics
-- Every measure at every grain that a report shows. The grain lists the dimensions grouped by.
WITH banded AS (
    SELECT *,
           CASE WHEN arrival_delay IS NULL THEN 6
                ELSE 1 + len([m FOR m IN [15, 60, 120, 180] IF arrival_delay >= m])
           END::INTEGER AS delay_order,
           (6 - len([m FOR m IN [300, 600, 1000, 1500, 2500] IF distance < m]))::INTEGER
               AS distance_order
    FROM build_flight_economics
), sums AS (
    SELECT concat_ws(' ', if(grouping(carrier_code) = 0, 'carrier', NULL),
                          if(grouping(flight_month) = 0, 'month', NULL),
                          if(grouping(route) = 0, 'route', NULL),
                          if(grouping(day_of_week_number) = 0, 'weekday', NULL),
                          if(grouping(delay_order) = 0, 'delay', NULL),
                          if(grouping(distance_order) = 0, 'distance', NULL)) AS grain,
           carrier_code, flight_month, route, day_of_week_number, delay_order, distance_order,
           min(origin_airport) AS origin_airport,
           min(destination_airport) AS destination_airport,
           min(day_of_week_name) AS day_of_week_name,
           count(*) AS total_flights,
           sum(passengers)::BIGINT AS total_passengers,
           sum(seat_capacity)::BIGINT AS total_seat_capacity,
           sum(ticket_revenue)::DECIMAL(20, 2) AS total_revenue,
           sum(estimated_operating_cost)::DECIMAL(20, 2) AS total_operating_cost,
           sum(estimated_profit)::DECIMAL(20, 2) AS total_profit,
           nullif(count(distance), 0) AS costed_flights,
           sum(distance) AS miles,
           sum(distance * seat_capacity) AS seat_miles,
           sum(100 * arrival_delay) / count(arrival_delay) AS arrival_hundredths,
           sum(100 * departure_delay) / count(departure_delay) AS departure_hundredths,
           sum(100 * revenue_per_passenger) / count(revenue_per_passenger) AS yield_cents,
           sum(is_arrival_delayed_15::INTEGER) AS late_arrivals,
           sum(is_departure_delayed_15::INTEGER) AS late_departures
    FROM banded
    GROUP BY GROUPING SETS (
        CUBE (carrier_code, flight_month, route), day_of_week_number, delay_order, distance_order
    )
)
SELECT *,
       (round(1000000 * total_profit / nullif(100 * total_revenue, 0)) / 100)::DECIMAL(14, 2)
           AS profit_margin_pct,
       (round(10000 * total_passengers / nullif(total_seat_capacity, 0)) / 100)::DECIMAL(14, 2)
           AS weighted_load_factor_pct,
       (round(100 * total_revenue / nullif(total_passengers, 0)) / 100)::DECIMAL(14, 2)
           AS weighted_revenue_per_passenger,
       (round(yield_cents) / 100)::DECIMAL(14, 2) AS average_revenue_per_passenger,
       (round(1000000 * total_revenue / nullif(100 * seat_miles, 0)) / 10000)::DECIMAL(14, 4)
           AS route_rasm,
       (round(100 * miles / costed_flights) / 100)::DECIMAL(14, 2) AS average_distance,
       (round(100 * total_revenue / total_flights) / 100)::DECIMAL(14, 2)
           AS average_revenue_per_flight,
       (round(100 * total_operating_cost / costed_flights) / 100)::DECIMAL(14, 2)
           AS average_operating_cost,
       (round(100 * total_profit / costed_flights) / 100)::DECIMAL(14, 2)
           AS average_profit_per_flight,
       (round(arrival_hundredths) / 100)::DECIMAL(14, 2) AS average_arrival_delay,
       (round(departure_hundredths) / 100)::DECIMAL(14, 2) AS average_departure_delay,
       (round(10000 * late_arrivals / total_flights) / 100)::DECIMAL(14, 2)
           AS arrival_delay_rate_pct,
       (round(10000 * late_departures / total_flights) / 100)::DECIMAL(14, 2)
           AS departure_delay_rate_pct
FROM sums
