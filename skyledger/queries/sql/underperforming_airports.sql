WITH months AS (
    SELECT DISTINCT origin, date_trunc('month', flight_date) AS month_start,
           sum(late) OVER own * count(*) OVER network
               > sum(late) OVER network * count(*) OVER own AS is_worse
    FROM (SELECT *, (arr_delay_minutes >= 15)::INTEGER AS late FROM ops_flights)
    WHERE late IS NOT NULL
    WINDOW network AS (PARTITION BY month_start), own AS (PARTITION BY month_start, origin)
)
SELECT origin, count(*) AS measured_months, count(*) FILTER (is_worse) AS worse_months,
       worse_months / measured_months AS worse_share
FROM months
GROUP BY origin
HAVING worse_share >= 0.75
