-- Trailing seven-day mean arrival delay per carrier and day.
WITH flights_once AS (SELECT DISTINCT * FROM flights),
d AS (
  SELECT Carrier, FlightDate, count(*) AS n, count(ArrDelay) AS na, sum(ArrDelay) AS sa
  FROM flights_once GROUP BY Carrier, FlightDate
), w AS (
  SELECT Carrier, FlightDate,
         sum(n) OVER win AS flights_7d, sum(na) OVER win AS arr_rows_7d, sum(sa) OVER win AS sa_7d
  FROM d
  WINDOW win AS (PARTITION BY Carrier ORDER BY FlightDate RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
)
SELECT Carrier, FlightDate, flights_7d::BIGINT AS flights_7d, arr_rows_7d::BIGINT AS arr_rows_7d,
       CASE WHEN arr_rows_7d > 0 THEN CAST(sa_7d AS DOUBLE) / arr_rows_7d END AS mean_arr_7d
FROM w
