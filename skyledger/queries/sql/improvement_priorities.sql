-- uses: penalized_flights
WITH pairs AS (
    SELECT origin, reporting_airline, count(*) FILTER (penalty > 0) AS late_flights,
           sum(penalty)::BIGINT AS total_penalty
    FROM penalized_flights
    GROUP BY origin, reporting_airline
)
SELECT *,
       (row_number() OVER costliest)::INTEGER AS priority_rank,
       sum(total_penalty) OVER costliest / nullif(sum(total_penalty) OVER (), 0) AS cumulative_share
FROM pairs
WINDOW costliest AS (ORDER BY total_penalty DESC, origin, reporting_airline)
