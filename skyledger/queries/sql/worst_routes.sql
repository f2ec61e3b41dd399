WITH routes AS (
    SELECT origin, dest, count(arr_delay_minutes) AS measured_flights,
           count(*) FILTER (arr_delay_minutes >= 15) AS late_flights,
           late_flights / measured_flights AS late_rate,
           avg(arr_delay_minutes) AS average_arrival_delay
    FROM ops_flights
    GROUP BY origin, dest
    HAVING measured_flights >= 10
)
SELECT (row_number() OVER (ORDER BY late_rate DESC, origin, dest))::INTEGER AS route_rank, *
FROM routes
QUALIFY route_rank <= 20
