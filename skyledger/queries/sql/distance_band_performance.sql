-- uses: economics_measures
SELECT distance_order,
       ['Under 300 miles', '300-599 miles', '600-999 miles', '1,000-1,499 miles',
        '1,500-2,499 miles', '2,500+ miles'][distance_order] AS distance_band,
       total_flights, total_passengers,
       average_revenue_per_flight, average_operating_cost, average_profit_per_flight,
       total_revenue, total_profit, profit_margin_pct, weighted_load_factor_pct
FROM economics_measures
WHERE grain = 'distance'
