-- uses: build_commercial_flights
-- Ratios divide whole numbers, scaled to the last decimal kept, so that rounding them is exact.
WITH sold AS (
    SELECT flight_id, max(seat_capacity) AS seats, sum(passengers)::BIGINT AS carried,
           sum(100 * ticket_revenue)::BIGINT AS cents, sum(ticket_revenue) AS revenue
    FROM flight_fare_sales
    GROUP BY flight_id
), costed AS (
    SELECT *,
           12000 + 15 * distance + 22 * carried + (
               SELECT coalesce(max(dollars), 0)
               FROM (VALUES (15, 1500), (60, 4500), (120, 9000), (180, 15000)) p(minutes, dollars)
               WHERE minutes <= arrival_delay
           ) AS cost
    FROM build_commercial_flights JOIN sold USING (flight_id)
)
SELECT flight_id, flight_date,
       year(flight_date)::INTEGER AS flight_year,
       month(flight_date)::INTEGER AS flight_month,
       dayofweek(flight_date)::INTEGER AS day_of_week_number,
       dayname(flight_date) AS day_of_week_name,
       carrier_code, flight_number, origin_airport, destination_airport,
       origin_airport || '-' || destination_airport AS route,
       distance, departure_delay, arrival_delay,
       (departure_delay >= 15) IS TRUE AS is_departure_delayed_15,
       (arrival_delay >= 15) IS TRUE AS is_arrival_delayed_15,
       seats AS seat_capacity,
       carried AS passengers,
       revenue::DECIMAL(14, 2) AS ticket_revenue,
       TRY_CAST(round(cents / nullif(carried, 0)) / 100 AS DECIMAL(14, 2)) AS revenue_per_passenger,
       TRY_CAST(round(10000 * carried / nullif(seats, 0)) / 10000 AS DECIMAL(10, 4)) AS load_factor,
       cost::DECIMAL(14, 2) AS estimated_operating_cost,
       (revenue - cost)::DECIMAL(14, 2) AS estimated_profit,
       TRY_CAST(round(1000000 * (revenue - cost) / nullif(cents, 0)) / 10000 AS DECIMAL(10, 4))
           AS profit_margin,
       TRY_CAST(round(10000 * cents / nullif(100 * distance, 0)) / 10000 AS DECIMAL(12, 4))
           AS revenue_per_mile,
       TRY_CAST(round(10000 * cents / nullif(100 * distance * seats, 0)) / 10000 AS DECIMAL(12, 4))
           AS revenue_per_available_seat_mile
FROM costed
