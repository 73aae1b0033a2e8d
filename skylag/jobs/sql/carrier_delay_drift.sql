-- Each carrier's monthly mean arrival delay against its previous three months.
WITH flights_once AS (SELECT DISTINCT * FROM flights),
m AS (
  SELECT Carrier, date_trunc('month', FlightDate)::DATE AS month_start,
         count(*)::BIGINT AS arr_rows, sum(ArrDelay) AS arr_sum
  FROM flights_once WHERE ArrDelay IS NOT NULL GROUP BY ALL
), w AS (
  SELECT *, year(month_start) * 12 + month(month_start) AS month_no FROM m
), t AS (
  SELECT w.*,
         sum(arr_rows) OVER win AS t_rows, sum(arr_sum) OVER win AS t_sum
  FROM w
  WINDOW win AS (PARTITION BY Carrier ORDER BY month_no RANGE BETWEEN 3 PRECEDING AND 1 PRECEDING)
)
SELECT Carrier, month_start, arr_rows,
       CAST(arr_sum AS DOUBLE) / arr_rows AS mean_arr_delay,
       CASE WHEN t_rows > 0 THEN CAST(t_sum AS DOUBLE) / t_rows END AS trailing_mean,
       CAST(arr_sum AS DOUBLE) / arr_rows - CASE WHEN t_rows > 0 THEN CAST(t_sum AS DOUBLE) / t_rows END AS drift
FROM t
