-- uses: economics_measures
SELECT route, origin_airport, destination_airport,
       total_flights, total_passengers, total_revenue, total_operating_cost, total_profit,
       profit_margin_pct, weighted_load_factor_pct, average_arrival_delay, arrival_delay_rate_pct
FROM economics_measures
WHERE grain = 'route' AND total_flights >= 1000
ORDER BY total_profit NULLS LAST, route
LIMIT 20
