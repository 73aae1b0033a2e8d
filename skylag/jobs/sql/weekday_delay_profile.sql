-- Mean delays per day of week.
WITH flights_once AS (SELECT DISTINCT * FROM flights)
SELECT DayOfWeek, count(*)::BIGINT AS flights, avg(DepDelay) AS mean_dep_delay, avg(ArrDelay) AS mean_arr_delay
FROM flights_once GROUP BY DayOfWeek
