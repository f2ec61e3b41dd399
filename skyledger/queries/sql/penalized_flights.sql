SELECT *,
       (SELECT coalesce(max(dollars), 0)
        FROM (VALUES (15, 1500), (60, 4500), (120, 9000), (180, 15000)) p(minutes, dollars)
        WHERE minutes <= arr_delay_minutes) AS penalty
FROM ops_flights
