-- uses: top_routes
SELECT * FROM completed_flights SEMI JOIN top_routes USING (origin_airport, destination_airport)
