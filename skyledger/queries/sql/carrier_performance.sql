-- uses: economics_measures
SELECT carrier_code,
       total_flights, total_passengers, total_revenue, total_operating_cost, total_profit,
       profit_margin_pct, weighted_load_factor_pct, average_arrival_delay, arrival_delay_rate_pct,
       weighted_revenue_per_passenger, average_revenue_per_passenger
FROM economics_measures
WHERE grain = 'carrier'
