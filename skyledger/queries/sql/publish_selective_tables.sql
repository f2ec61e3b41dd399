-- uses: build_commercial_flights, build_flight_economics
WITH flight_rows AS (
    SELECT 'commercial_flights' AS table_name, *, NULL AS revenue FROM build_commercial_flights
    UNION ALL BY NAME
    SELECT 'flight_economics' AS table_name, *, ticket_revenue AS revenue FROM build_flight_economics
), selections AS (
    SELECT table_name, flight_id AS id, revenue,
           unnest(['month', 'carrier', 'route']) AS filter_name,
           unnest([strftime(flight_date, '%Y-%m'), carrier_code,
                   origin_airport || '-' || destination_airport]) AS filter_value
    FROM flight_rows
    UNION ALL
    SELECT 'bookings', booking_id, ticket_price, unnest(['flight', 'customer', 'class']),
           unnest([flight_id, customer_id, class_id])::VARCHAR
    FROM bookings
)
SELECT table_name, filter_name, filter_value, count(*) AS row_count,
       min(id) AS first_id, max(id) AS last_id, sum(revenue)::DECIMAL(20,2) AS total_revenue
FROM selections
GROUP BY ALL
