-- uses: economics_measures
SELECT flight_month,
       monthname(make_date(2024, flight_month, 1)) AS month_name,
       rpad(month_name, 9, ' ') AS month_name_padded,
       total_flights, total_passengers, total_revenue, total_operating_cost, total_profit,
       profit_margin_pct, weighted_load_factor_pct, average_arrival_delay, arrival_delay_rate_pct
FROM economics_measures
WHERE grain = 'month'
