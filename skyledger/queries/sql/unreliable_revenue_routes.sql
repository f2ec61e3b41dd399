-- uses: economics_measures
SELECT route, origin_airport, destination_airport,
       total_flights, total_revenue, total_profit, profit_margin_pct,
       average_arrival_delay, arrival_delay_rate_pct
FROM economics_measures
WHERE grain = 'route' AND total_flights >= 1000 AND 5 * late_arrivals >= total_flights
ORDER BY total_revenue DESC, route
LIMIT 20
