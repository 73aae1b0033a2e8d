-- The twenty most delayed routes with at least 100 arrivals.
WITH flights_once AS (SELECT DISTINCT * FROM flights),
r AS (
  SELECT OriginAirportID, DestAirportID, count(*)::BIGINT AS arr_rows, avg(ArrDelay) AS mean_arr_delay
  FROM flights_once WHERE ArrDelay IS NOT NULL GROUP BY ALL HAVING count(*) >= 100
)
SELECT CAST(row_number() OVER (ORDER BY mean_arr_delay DESC, OriginAirportID, DestAirportID) AS INTEGER) AS route_rank,
       OriginAirportID, DestAirportID, arr_rows, mean_arr_delay
FROM r
ORDER BY route_rank
LIMIT 20
