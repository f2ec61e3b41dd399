WITH months AS (
    SELECT date_trunc('month', flight_date)::DATE AS month_start, count(*) AS total_bookings,
           sum(ticket_price)::DECIMAL(20, 2) AS total_revenue
    FROM bookings JOIN ops_flights USING (flight_id)
    GROUP BY month_start
)
SELECT months.*,
       (months.total_revenue - earlier.total_revenue)::DECIMAL(20, 2) AS revenue_change,
       (round(1000000 * revenue_change / nullif(100 * earlier.total_revenue, 0)) / 100)
           ::DECIMAL(14, 2) AS revenue_change_pct
FROM months
LEFT JOIN months AS earlier ON earlier.month_start + INTERVAL 1 MONTH = months.month_start
