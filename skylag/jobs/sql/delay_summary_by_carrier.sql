-- Punctuality per carrier over distinct flight rows.
WITH flights_once AS (SELECT DISTINCT * FROM flights)
SELECT Carrier, count(*)::BIGINT AS flights, count(*) FILTER (WHERE DepDelay IS NULL)::BIGINT AS cancelled,
       avg(DepDelay) AS mean_dep_delay, avg(ArrDelay) AS mean_arr_delay,
       count(*) FILTER (WHERE ArrDelay >= 15)::BIGINT AS late_arrivals,
       CASE WHEN count(ArrDelay) > 0 THEN (count(*) FILTER (WHERE ArrDelay >= 15)) / count(ArrDelay) END AS late_share
FROM flights_once GROUP BY Carrier
