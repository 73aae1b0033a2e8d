-- Volume, mean delays and carriers of every directed route.
WITH flights_once AS (SELECT DISTINCT * FROM flights)
SELECT OriginAirportID, DestAirportID, count(*)::BIGINT AS flights, avg(DepDelay) AS mean_dep_delay,
       avg(ArrDelay) AS mean_arr_delay, count(DISTINCT Carrier)::BIGINT AS carriers
FROM flights_once GROUP BY OriginAirportID, DestAirportID
