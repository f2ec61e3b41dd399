-- uses: economics_measures
SELECT delay_order,
       ['On time or under 15 minutes', '15-59 minutes', '60-119 minutes', '120-179 minutes',
        '180+ minutes', 'Unknown'][delay_order] AS delay_category,
       total_flights, total_passengers, average_arrival_delay,
       average_revenue_per_flight, average_operating_cost, average_profit_per_flight,
       total_revenue, total_operating_cost, total_profit, profit_margin_pct
FROM economics_measures
WHERE grain = 'delay'
