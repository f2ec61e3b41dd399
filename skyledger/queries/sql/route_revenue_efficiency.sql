-- uses: economics_measures
SELECT route, origin_airport, destination_airport,
       total_flights, total_revenue, route_rasm, weighted_load_factor_pct, profit_margin_pct
FROM economics_measures
WHERE grain = 'route' AND total_flights >= 1000
ORDER BY route_rasm DESC NULLS FIRST, route
LIMIT 20
