-- uses: build_commercial_flights
SELECT count(*) AS total_sales_records,
       count(DISTINCT flight_id) AS distinct_flights,
       count(DISTINCT fare_class) AS fare_classes,
       count(*) FILTER (passengers NOT BETWEEN 0 AND seat_capacity) AS invalid_capacity_records,
       count(*) FILTER (flight_id NOT IN (SELECT flight_id FROM build_commercial_flights))
           AS unmatched_flights
FROM flight_fare_sales
