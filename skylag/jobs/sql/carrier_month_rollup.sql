-- Flights and mean arrival delay by carrier and month, with subtotals.
WITH flights_once AS (SELECT DISTINCT * FROM flights),
m AS (SELECT Carrier, date_trunc('month', FlightDate)::DATE AS month_start, ArrDelay FROM flights_once)
SELECT CAST(CASE grouping(Carrier, month_start) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS INTEGER) AS level,
       Carrier, month_start, count(*)::BIGINT AS flights, avg(ArrDelay) AS mean_arr_delay
FROM m GROUP BY ROLLUP (Carrier, month_start)
