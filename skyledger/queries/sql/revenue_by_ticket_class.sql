SELECT class_id, class_name, count(*) AS total_bookings,
       sum(ticket_price)::DECIMAL(20, 2) AS total_revenue,
       (round(1000000 * total_revenue / (SELECT nullif(sum(100 * ticket_price), 0) FROM bookings))
           / 100)::DECIMAL(14, 2) AS revenue_share_pct
FROM bookings LEFT JOIN ticket_classes USING (class_id)
GROUP BY class_id, class_name
