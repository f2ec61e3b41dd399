-- uses: completed_flights
SELECT (row_number() OVER (ORDER BY count(*) DESC, origin_airport, destination_airport))::INTEGER
           AS route_rank,
       origin_airport, destination_airport, count(*) AS annual_flights
FROM completed_flights
GROUP BY origin_airport, destination_airport
QUALIFY route_rank <= 130
