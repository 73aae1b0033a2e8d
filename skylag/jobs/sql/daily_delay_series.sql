-- Daily flights, cancellations and mean delays.
WITH flights_once AS (SELECT DISTINCT * FROM flights)
SELECT FlightDate, count(*)::BIGINT AS flights, count(*) FILTER (WHERE DepDelay IS NULL)::BIGINT AS cancelled,
       avg(DepDelay) AS mean_dep_delay, avg(ArrDelay) AS mean_arr_delay
FROM flights_once GROUP BY FlightDate
