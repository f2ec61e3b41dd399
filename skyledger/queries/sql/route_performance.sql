-- uses: economics_measures
SELECT route, origin_airport, destination_airport,
       total_flights, total_passengers, total_seat_capacity, total_revenue, total_operating_cost,
       total_profit, profit_margin_pct, weighted_load_factor_pct, weighted_revenue_per_passenger,
       route_rasm, average_distance, average_arrival_delay, average_departure_delay,
       arrival_delay_rate_pct, departure_delay_rate_pct
FROM economics_measures
WHERE grain = 'route'
