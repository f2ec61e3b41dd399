WITH months AS (
    SELECT date_trunc('month', flight_date)::DATE AS month_start, count(*) AS total_flights,
           count(*) FILTER (cancelled) AS cancellations, count(*) FILTER (diverted) AS diversions,
           avg(arr_delay_minutes) AS average_arrival_delay,
           avg((arr_delay_minutes >= 15)::INTEGER) AS late_rate
    FROM ops_flights
    GROUP BY month_start
)
SELECT months.*, earlier.late_rate AS previous_late_rate, later.late_rate AS next_late_rate
FROM months
LEFT JOIN months AS earlier ON earlier.month_start + INTERVAL 1 MONTH = months.month_start
LEFT JOIN months AS later ON later.month_start - INTERVAL 1 MONTH = months.month_start
