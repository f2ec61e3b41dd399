-- uses: flight_ledger
SELECT origin, dest, count(*) AS total_flights,
       sum(revenue)::DECIMAL(20, 2) AS total_revenue,
       sum(profit)::DECIMAL(20, 2) AS total_profit,
       (round(1000000 * total_profit / nullif(100 * total_revenue, 0)) / 10000)::DECIMAL(18, 4)
           AS profit_margin,
       if(profit_margin IS NULL, NULL, dense_rank() OVER (ORDER BY profit_margin DESC NULLS LAST))
           ::INTEGER AS margin_rank
FROM flight_ledger
WHERE profit IS NOT NULL
GROUP BY origin, dest
