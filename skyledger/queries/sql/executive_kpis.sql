-- uses: economics_measures
SELECT total_flights, total_passengers, total_revenue, total_operating_cost, total_profit,
       profit_margin_pct, weighted_load_factor_pct, average_arrival_delay, arrival_delay_rate_pct
FROM economics_measures
WHERE grain = ''
