-- Departures and arrivals per airport and month.
WITH flights_once AS (SELECT DISTINCT * FROM flights),
e AS (
  SELECT OriginAirportID AS airport_id, date_trunc('month', FlightDate)::DATE AS month_start, 1 AS dep, 0 AS arr FROM flights_once
  UNION ALL
  SELECT DestAirportID, date_trunc('month', FlightDate)::DATE, 0, 1 FROM flights_once
), t AS (
  SELECT airport_id, month_start, sum(dep)::BIGINT AS departures, sum(arr)::BIGINT AS arrivals
  FROM e WHERE airport_id IS NOT NULL GROUP BY ALL
)
SELECT t.airport_id, month_start, a.name, departures, arrivals
FROM t LEFT JOIN airports a ON a.airport_id = t.airport_id
