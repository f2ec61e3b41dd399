WITH legs AS (
    SELECT *,
           (dep_delay_minutes >= 15 AND lag(arr_delay_minutes) OVER day_order >= 15
            AND lag(dest) OVER day_order = origin) IS TRUE AS is_knock_on
    FROM ops_flights
    WHERE tail_number IS NOT NULL AND crs_dep_time IS NOT NULL AND cancelled IS NOT TRUE
    WINDOW day_order AS (PARTITION BY tail_number, flight_date ORDER BY crs_dep_time, flight_id)
), chained AS (
    SELECT *, count(*) FILTER (NOT is_knock_on) OVER (
                  PARTITION BY tail_number, flight_date ORDER BY crs_dep_time, flight_id
              ) AS chain_number
    FROM legs
)
SELECT min(flight_id) FILTER (NOT is_knock_on) AS root_flight_id, tail_number, flight_date,
       min(origin) FILTER (NOT is_knock_on) AS root_origin,
       count(*) - 1 AS knock_on_flights,
       (sum(dep_delay_minutes) FILTER (is_knock_on))::DECIMAL(16, 1) AS knock_on_minutes
FROM chained
GROUP BY tail_number, flight_date, chain_number
HAVING count(*) > 1
