WITH RECURSIVE legs AS (
    SELECT flight_date, origin_airport, destination_airport, scheduled_arrival_time,
           scheduled_departure_time // 100 * 60 + scheduled_departure_time % 100 AS departs,
           scheduled_arrival_time // 100 * 60 + scheduled_arrival_time % 100 AS arrives
    FROM flights
    WHERE flight_date IS NOT NULL AND origin_airport || destination_airport IS NOT NULL
      AND NOT (cancelled OR diverted)
      AND scheduled_departure_time >= 0 AND scheduled_arrival_time <= 2400
      AND scheduled_departure_time < scheduled_arrival_time
      AND scheduled_departure_time % 100 < 60 AND scheduled_arrival_time % 100 < 60
), trips(flight_date, airport_code, hub, arrival, arrives, leg_count) AS (
    SELECT flight_date, destination_airport, origin_airport, scheduled_arrival_time, arrives, 1
    FROM legs
    WHERE origin_airport = (
        SELECT origin_airport FROM legs GROUP BY ALL ORDER BY count(*) DESC, origin_airport LIMIT 1
    )
    UNION
    SELECT legs.flight_date, destination_airport, hub, scheduled_arrival_time, legs.arrives,
           leg_count + 1
    FROM trips
    JOIN legs ON legs.flight_date = trips.flight_date AND origin_airport = airport_code
             AND departs >= trips.arrives + 45
)
SELECT flight_date, airport_code, hub, min(arrival) AS earliest_arrival,
       min(leg_count) AS fewest_legs
FROM trips
WHERE airport_code != hub
GROUP BY ALL
