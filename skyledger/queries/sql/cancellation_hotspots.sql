SELECT origin, count(*) AS total_flights, count(*) FILTER (cancelled) AS cancellations,
       cancellations / total_flights AS cancellation_rate,
       count(*) FILTER (cancelled AND cancellation_code = 'A') AS code_a,
       count(*) FILTER (cancelled AND cancellation_code = 'B') AS code_b,
       count(*) FILTER (cancelled AND cancellation_code = 'C') AS code_c,
       count(*) FILTER (cancelled AND cancellation_code = 'D') AS code_d,
       cancellations - code_a - code_b - code_c - code_d AS code_other,
       (rank() OVER (ORDER BY cancellation_rate DESC))::INTEGER AS hotspot_rank
FROM ops_flights
GROUP BY origin
