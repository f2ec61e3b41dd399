WITH us_airports AS (
    SELECT * FROM airport_source WHERE country = 'US'
), findings(table_name, finding) AS (
    SELECT 'ops_flights', unnest([
        ('primary_key', 'flight_id', count(*) - count(DISTINCT flight_id)),
        ('foreign_key', 'origin',
         count(origin) FILTER (origin NOT IN (SELECT code FROM us_airports))),
        ('foreign_key', 'dest', count(dest) FILTER (dest NOT IN (SELECT code FROM us_airports))),
        ('foreign_key', 'tail_number',
         count(tail_number) FILTER (tail_number NOT IN (SELECT tail_number FROM aircraft))),
        ('not_null', 'flight_date', count(*) - count(flight_date)),
        ('not_null', 'reporting_airline', count(*) - count(reporting_airline)),
        ('not_null', 'origin', count(*) - count(origin)),
        ('not_null', 'dest', count(*) - count(dest)),
        ('max_length', 'reporting_airline', count(*) FILTER (length(reporting_airline) > 5)),
        ('max_length', 'flight_number', count(*) FILTER (length(flight_number) > 10)),
        ('max_length', 'tail_number', count(*) FILTER (length(tail_number) > 10)),
        ('max_length', 'origin', count(*) FILTER (length(origin) > 3)),
        ('max_length', 'dest', count(*) FILTER (length(dest) > 3)),
        ('max_length', 'cancellation_code', count(*) FILTER (length(cancellation_code) > 1))
    ]) FROM ops_flights
    UNION ALL
    SELECT 'aircraft', unnest([
        ('primary_key', 'tail_number', count(*) - count(DISTINCT tail_number)),
        ('max_length', 'tail_number', count(*) FILTER (length(tail_number) > 10)),
        ('max_length', 'manufacturer', count(*) FILTER (length(manufacturer) > 50)),
        ('max_length', 'model', count(*) FILTER (length(model) > 50))
    ]) FROM aircraft
    UNION ALL
    SELECT 'customers', unnest([
        ('primary_key', 'customer_id', count(*) - count(DISTINCT customer_id)),
        ('not_null', 'loyalty_tier', count(*) - count(loyalty_tier)),
        ('max_length', 'first_name', count(*) FILTER (length(first_name) > 50)),
        ('max_length', 'last_name', count(*) FILTER (length(last_name) > 50)),
        ('max_length', 'email', count(*) FILTER (length(email) > 150)),
        ('max_length', 'loyalty_tier', count(*) FILTER (length(loyalty_tier) > 20))
    ]) FROM customers
    UNION ALL
    SELECT 'bookings', unnest([
        ('primary_key', 'booking_id', count(*) - count(DISTINCT booking_id)),
        ('foreign_key', 'flight_id',
         count(flight_id) FILTER (flight_id NOT IN (SELECT flight_id FROM ops_flights))),
        ('foreign_key', 'customer_id',
         count(customer_id) FILTER (customer_id NOT IN (SELECT customer_id FROM customers))),
        ('foreign_key', 'class_id',
         count(class_id) FILTER (class_id NOT IN (SELECT class_id FROM ticket_classes))),
        ('not_null', 'flight_id', count(*) - count(flight_id)),
        ('not_null', 'customer_id', count(*) - count(customer_id)),
        ('not_null', 'class_id', count(*) - count(class_id)),
        ('not_null', 'ticket_price', count(*) - count(ticket_price)),
        ('not_null', 'booking_date', count(*) - count(booking_date))
    ]) FROM bookings
    UNION ALL
    SELECT 'ticket_classes', unnest([
        ('primary_key', 'class_id', count(*) - count(DISTINCT class_id)),
        ('not_null', 'class_name', count(*) - count(class_name)),
        ('not_null', 'price_multiplier', count(*) - count(price_multiplier)),
        ('max_length', 'class_name', count(*) FILTER (length(class_name) > 30))
    ]) FROM ticket_classes
    UNION ALL
    SELECT 'airport_source', unnest([
        ('max_length', 'name', count(*) FILTER (length(name) > 150)),
        ('max_length', 'city', count(*) FILTER (length(city) > 100)),
        ('max_length', 'subd', count(*) FILTER (length(subd) > 2))
    ]) FROM us_airports
)
SELECT table_name, finding[1] AS rule, finding[2] AS column_name, finding[3] AS violations
FROM findings
