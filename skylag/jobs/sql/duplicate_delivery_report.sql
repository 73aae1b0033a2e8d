-- Flights delivered more than once: deliveries, versions, first and last load.
WITH k AS (
  SELECT FlightDate, upper(trim(Carrier)) AS kc, FlightNum, OriginAirportID, *
  FROM raw_flight_data WHERE Carrier IS NOT NULL AND FlightNum IS NOT NULL
), v AS (
  SELECT FlightDate, kc, FlightNum, OriginAirportID, count(*) AS n, min(LoadedAt) AS lo, max(LoadedAt) AS hi
  FROM k
  GROUP BY FlightDate, kc, FlightNum, OriginAirportID, DayofMonth, DayOfWeek, Carrier, DestAirportID,
           DepDelay, ArrDelay
)
SELECT FlightDate, kc AS Carrier, FlightNum, OriginAirportID, sum(n)::BIGINT AS deliveries,
       count(*)::BIGINT AS versions, min(lo) AS first_loaded, max(hi) AS last_loaded
FROM v GROUP BY FlightDate, kc, FlightNum, OriginAirportID
HAVING sum(n) >= 2
