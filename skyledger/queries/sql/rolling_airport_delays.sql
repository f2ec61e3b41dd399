WITH days AS (
    SELECT origin_airport, flight_date, count(*) AS departures,
           count(*) FILTER (departure_delay >= 15) AS late_departures
    FROM flights
    WHERE departure_delay IS NOT NULL
    GROUP BY origin_airport, flight_date
)
SELECT days.*,
       sum(recent.departures)::BIGINT AS departures_7d,
       sum(recent.late_departures)::BIGINT AS late_departures_7d,
       sum(recent.late_departures) / sum(recent.departures) AS late_rate_7d
FROM days
JOIN days AS recent ON recent.origin_airport = days.origin_airport
                   AND recent.flight_date BETWEEN days.flight_date - 6 AND days.flight_date
GROUP BY ALL
