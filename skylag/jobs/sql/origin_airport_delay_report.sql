-- Departure punctuality per origin airport with city and name.
WITH flights_once AS (SELECT DISTINCT * FROM flights),
o AS (
  SELECT OriginAirportID, count(*)::BIGINT AS departures, avg(DepDelay) AS mean_dep_delay,
         max(DepDelay) AS max_dep_delay, count(*) FILTER (WHERE DepDelay IS NULL)::BIGINT AS cancelled
  FROM flights_once GROUP BY OriginAirportID
)
SELECT o.OriginAirportID, a.city, a.name, departures, mean_dep_delay, max_dep_delay, cancelled
FROM o LEFT JOIN airports a ON a.airport_id = o.OriginAirportID
