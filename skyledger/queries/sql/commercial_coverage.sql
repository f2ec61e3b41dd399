-- uses: build_commercial_flights
SELECT coalesce(month(flight_date), 0)::INTEGER AS flight_month,
       count(*) AS commercial_flights,
       count(DISTINCT (origin_airport, destination_airport)) AS total_routes,
       count(DISTINCT carrier_code) AS total_carriers,
       min(flight_date) AS first_date,
       max(flight_date) AS last_date
FROM build_commercial_flights
GROUP BY ROLLUP (month(flight_date))
