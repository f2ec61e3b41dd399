-- uses: flight_ledger
SELECT coalesce(model, seats || ' seats') AS model_label, count(*) AS total_flights,
       sum(revenue)::DECIMAL(20, 2) AS total_revenue,
       sum(profit)::DECIMAL(20, 2) AS total_profit,
       (round(100 * total_profit / total_flights) / 100)::DECIMAL(20, 2) AS profit_per_flight,
       (rank() OVER (ORDER BY total_profit DESC))::INTEGER AS profit_rank
FROM flight_ledger LEFT JOIN aircraft USING (tail_number)
WHERE profit IS NOT NULL
GROUP BY model_label
