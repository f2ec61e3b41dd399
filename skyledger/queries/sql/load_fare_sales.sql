-- uses: build_commercial_flights
SELECT *,
       CASE WHEN count(*) OVER (PARTITION BY flight_id, fare_class) > 1 THEN 'repeated_key'
            WHEN flight_id NOT IN (SELECT flight_id FROM build_commercial_flights)
                THEN 'unknown_flight'
            WHEN fare_class NOT IN ('Economy', 'Premium Economy', 'Business') THEN 'bad_class'
            WHEN seat_capacity < 0 THEN 'negative_seats'
            WHEN passengers < 0 THEN 'negative_passengers'
            WHEN passengers > seat_capacity THEN 'over_capacity'
            WHEN average_fare < 0 THEN 'negative_fare'
            WHEN ticket_revenue < 0 THEN 'negative_revenue'
            ELSE 'accepted'
       END AS status
FROM flight_fare_sales
