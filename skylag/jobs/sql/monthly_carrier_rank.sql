-- Carriers ranked by mean arrival delay within each month.
WITH flights_once AS (SELECT DISTINCT * FROM flights),
m AS (
  SELECT date_trunc('month', FlightDate)::DATE AS month_start, Carrier, avg(ArrDelay) AS mean_arr_delay
  FROM flights_once WHERE ArrDelay IS NOT NULL GROUP BY ALL
)
SELECT month_start, Carrier, mean_arr_delay,
       CAST(rank() OVER (PARTITION BY month_start ORDER BY mean_arr_delay) AS INTEGER) AS carrier_rank
FROM m
