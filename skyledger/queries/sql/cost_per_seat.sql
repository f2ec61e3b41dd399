-- uses: flight_ledger
SELECT tail_number, count(*) AS total_flights, sum(seats)::BIGINT AS total_seats,
       sum(operating_cost)::DECIMAL(20, 2) AS total_operating_cost,
       (round(100 * total_operating_cost / nullif(total_seats, 0)) / 100)::DECIMAL(14, 2)
           AS cost_per_seat
FROM flight_ledger
WHERE profit IS NOT NULL AND tail_number IS NOT NULL
GROUP BY tail_number
