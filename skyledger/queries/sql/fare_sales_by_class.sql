-- uses: fare_class_performance
SELECT fare_class, total_passengers AS passengers, total_revenue AS revenue, weighted_average_fare,
       (SELECT round(sum(100 * sales.average_fare) / count(*)) / 100
        FROM flight_fare_sales AS sales
        WHERE sales.fare_class = classes.fare_class)::DECIMAL(14, 2) AS average_fare
FROM fare_class_performance AS classes
