SELECT origin_airport, (scheduled_departure_time // 100)::INTEGER AS departure_hour,
       count(*) AS departures,
       count(*) FILTER (departure_delay >= 15) / count(*) AS late_rate,
       median(departure_delay::DOUBLE) AS median_delay,
       (rank() OVER (PARTITION BY origin_airport ORDER BY late_rate DESC))::INTEGER AS hour_rank
FROM flights
WHERE origin_airport IS NOT NULL AND departure_delay IS NOT NULL AND cancelled IS NOT TRUE
  AND scheduled_departure_time BETWEEN 0 AND 2399
GROUP BY origin_airport, departure_hour
