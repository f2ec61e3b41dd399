-- uses: build_commercial_flights
WITH findings(table_name, finding) AS (
    SELECT 'flights', unnest([
        ('primary_key', 'flight_id', count(*) - count(DISTINCT flight_id)),
        ('not_null', 'flight_id', count(*) - count(flight_id)),
        ('max_length', 'carrier_code', count(*) FILTER (length(carrier_code) > 10)),
        ('max_length', 'tail_number', count(*) FILTER (length(tail_number) > 20)),
        ('max_length', 'origin_airport', count(*) FILTER (length(origin_airport) > 10)),
        ('max_length', 'destination_airport', count(*) FILTER (length(destination_airport) > 10)),
        ('max_length', 'cancellation_code', count(*) FILTER (length(cancellation_code) > 5))
    ]) FROM flights
    UNION ALL
    SELECT 'flight_fare_sales', unnest([
        ('primary_key', 'flight_id,fare_class',
         count(*) - count(DISTINCT (flight_id, fare_class))),
        ('not_null', 'flight_id', count(*) - count(flight_id)),
        ('not_null', 'fare_class', count(*) - count(fare_class)),
        ('not_null', 'seat_capacity', count(*) - count(seat_capacity)),
        ('not_null', 'passengers', count(*) - count(passengers)),
        ('not_null', 'average_fare', count(*) - count(average_fare)),
        ('not_null', 'ticket_revenue', count(*) - count(ticket_revenue)),
        ('max_length', 'fare_class', count(*) FILTER (length(fare_class) > 30)),
        ('foreign_key', 'flight_id',
         count(*) FILTER (flight_id NOT IN (SELECT flight_id FROM build_commercial_flights))),
        ('allowed_values', 'fare_class',
         count(*) FILTER (fare_class NOT IN ('Economy', 'Premium Economy', 'Business'))),
        ('nonnegative', 'seat_capacity', count(*) FILTER (seat_capacity < 0)),
        ('nonnegative', 'passengers', count(*) FILTER (passengers < 0)),
        ('nonnegative', 'average_fare', count(*) FILTER (average_fare < 0)),
        ('nonnegative', 'ticket_revenue', count(*) FILTER (ticket_revenue < 0)),
        ('within_capacity', 'passengers', count(*) FILTER (passengers > seat_capacity))
    ]) FROM flight_fare_sales
)
SELECT table_name, finding[1] AS rule, finding[2] AS column_name, finding[3] AS violations
FROM findings
