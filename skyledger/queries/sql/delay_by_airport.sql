WITH leaving AS (
    SELECT origin AS airport_code, count(*) AS n, avg(dep_delay_minutes) AS average_departure_delay
    FROM ops_flights GROUP BY origin
), landing AS (
    SELECT dest AS airport_code, count(*) AS n, avg(arr_delay_minutes) AS average_arrival_delay
    FROM ops_flights GROUP BY dest
)
SELECT airport_code, coalesce(leaving.n, 0) AS departures, coalesce(landing.n, 0) AS arrivals,
       average_departure_delay, average_arrival_delay
FROM leaving FULL JOIN landing USING (airport_code)
