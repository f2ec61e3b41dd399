-- uses: economics_measures, fare_class_performance
WITH view_rows AS (
    SELECT grain, total_passengers, total_revenue, total_profit FROM economics_measures
    UNION ALL
    SELECT 'class', total_passengers, total_revenue, NULL FROM fare_class_performance
)
SELECT view_name,
       count(view_rows.grain) AS row_count,
       sum(total_passengers)::BIGINT AS total_passengers,
       sum(total_revenue)::DECIMAL(20, 2) AS total_revenue,
       sum(total_profit)::DECIMAL(20, 2) AS total_profit
FROM (VALUES ('vw_executive_summary', ''),
             ('vw_carrier_performance', 'carrier'),
             ('vw_monthly_performance', 'month'),
             ('vw_route_performance', 'route'),
             ('vw_delay_impact', 'delay'),
             ('vw_fare_class_performance', 'class'),
             ('vw_day_of_week_performance', 'weekday'),
             ('vw_distance_band_performance', 'distance')) AS published(view_name, grain)
LEFT JOIN view_rows USING (grain)
GROUP BY view_name
