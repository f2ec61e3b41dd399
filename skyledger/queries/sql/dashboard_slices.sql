-- uses: economics_measures
SELECT coalesce(carrier_code, 'ALL') AS carrier_code,
       coalesce(flight_month, 0) AS flight_month,
       coalesce(route, 'ALL') AS route,
       total_flights, total_passengers, total_revenue, total_profit,
       profit_margin_pct, weighted_load_factor_pct, arrival_delay_rate_pct
FROM economics_measures
WHERE grain NOT IN ('weekday', 'delay', 'distance') AND total_flights > 0
