-- uses: clean_flight_extracts
-- The whole record as the last sort key compares its columns in their order.
SELECT row_number() OVER (ORDER BY flight_date, carrier_code, flight_number, origin_airport,
                                   destination_airport, scheduled_departure_time, record
                         ) AS flight_id,
       *,
       year(flight_date)::INTEGER AS flight_year,
       month(flight_date)::INTEGER AS flight_month,
       dayofweek(flight_date)::INTEGER AS day_of_week_number,
       dayname(flight_date) AS day_of_week_name
FROM clean_flight_extracts AS record
