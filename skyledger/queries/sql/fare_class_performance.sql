WITH classes AS (
    SELECT fare_class,
           sum(passengers)::BIGINT AS total_passengers,
           sum(seat_capacity)::BIGINT AS total_seat_capacity,
           sum(ticket_revenue)::DECIMAL(20, 2) AS total_revenue
    FROM flight_fare_sales
    GROUP BY fare_class
)
SELECT *,
       (round(100 * total_revenue / nullif(total_passengers, 0)) / 100)::DECIMAL(14, 2)
           AS weighted_average_fare,
       (round(10000 * total_passengers / nullif(total_seat_capacity, 0)) / 100)::DECIMAL(14, 2)
           AS fare_class_load_factor_pct,
       (round(10000 * total_passengers / nullif(sum(total_passengers) OVER (), 0)) / 100)
           ::DECIMAL(14, 2) AS passenger_share_pct,
       (round(1000000 * total_revenue / nullif(sum(100 * total_revenue) OVER (), 0)) / 100)
           ::DECIMAL(14, 2) AS revenue_share_pct
FROM classes
