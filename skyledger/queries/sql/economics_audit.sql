-- uses: executive_kpis
SELECT count(*) AS total_flights,
       count(DISTINCT flight_id) AS distinct_flight_ids,
       count(*) - count(estimated_profit + load_factor) AS null_economics_records,
       count(*) FILTER (load_factor NOT BETWEEN 0 AND 1) AS invalid_load_factor_records,
       (SELECT total_revenue FROM executive_kpis) AS total_revenue,
       (SELECT total_operating_cost FROM executive_kpis) AS total_cost,
       (SELECT total_profit FROM executive_kpis) AS total_profit,
       (SELECT profit_margin_pct FROM executive_kpis) AS overall_profit_margin_pct,
       (round(sum(10000 * load_factor) / count(load_factor)) / 100)::DECIMAL(14, 2)
           AS average_load_factor_pct
FROM build_flight_economics
