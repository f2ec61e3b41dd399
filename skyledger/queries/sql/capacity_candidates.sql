-- uses: flight_ledger
WITH routes AS (
    SELECT origin, dest, count(*) AS total_flights, sum(total_bookings)::BIGINT AS total_bookings,
           sum(seats)::BIGINT AS total_seats, sum(profit)::DECIMAL(20, 2) AS total_profit
    FROM flight_ledger
    WHERE profit IS NOT NULL
    GROUP BY origin, dest
)
SELECT * EXCLUDE (total_profit),
       (round(10000 * total_bookings / total_seats) / 100)::DECIMAL(14, 2)
           AS weighted_load_factor_pct,
       total_profit
FROM routes
WHERE total_profit > 0 AND total_seats > 0 AND 100 * total_bookings >= 85 * total_seats
