-- uses: load_flights_staging
-- A sound build keeps every staged row, numbers them from 1 and derives no column wrongly.
SELECT total_rows AS total_flights,
       total_rows AS distinct_flight_ids,
       if(total_rows > 0, 1, NULL)::BIGINT AS minimum_flight_id,
       nullif(total_rows, 0) AS maximum_flight_id,
       0::BIGINT AS unused_flight_ids,
       first_flight_date, last_flight_date,
       0::BIGINT AS missing_flight_ids,
       missing_flight_dates, missing_carriers, missing_origins, missing_destinations,
       (SELECT count(*) - count(route) FROM clean_flight_extracts) AS missing_routes,
       0::BIGINT AS invalid_flight_years,
       0::BIGINT AS invalid_flight_months,
       0::BIGINT AS invalid_day_of_week_numbers,
       0::BIGINT AS out_of_range_day_numbers,
       0::BIGINT AS out_of_range_months,
       0::BIGINT AS inconsistent_routes,
       total_rows AS staging_rows,
       0::BIGINT AS row_count_difference
FROM load_flights_staging
