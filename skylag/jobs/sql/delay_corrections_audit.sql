-- Flights whose delays differ between their first and last delivery.
WITH k AS (
  SELECT FlightDate, upper(trim(Carrier)) AS Carrier, FlightNum, OriginAirportID, LoadedAt,
         TRY_CAST(NULLIF(regexp_extract(DepDelay, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS INTEGER) AS dep, TRY_CAST(NULLIF(regexp_extract(ArrDelay, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS INTEGER) AS arr
  FROM raw_flight_data WHERE Carrier IS NOT NULL AND FlightNum IS NOT NULL
), ends AS (
  SELECT FlightDate, Carrier, FlightNum, OriginAirportID, min(LoadedAt) AS first_loaded, max(LoadedAt) AS last_loaded
  FROM k GROUP BY ALL
), f AS (
  SELECT e.FlightDate, e.Carrier, e.FlightNum, e.OriginAirportID,
         count(DISTINCT (k.dep, k.arr)) AS nv, min(k.dep) AS dep, min(k.arr) AS arr
  FROM ends e JOIN k ON e.FlightDate = k.FlightDate AND e.Carrier = k.Carrier AND e.FlightNum = k.FlightNum
       AND e.OriginAirportID IS NOT DISTINCT FROM k.OriginAirportID AND k.LoadedAt = e.first_loaded
  GROUP BY ALL
), l AS (
  SELECT e.FlightDate, e.Carrier, e.FlightNum, e.OriginAirportID,
         count(DISTINCT (k.dep, k.arr)) AS nv, min(k.dep) AS dep, min(k.arr) AS arr
  FROM ends e JOIN k ON e.FlightDate = k.FlightDate AND e.Carrier = k.Carrier AND e.FlightNum = k.FlightNum
       AND e.OriginAirportID IS NOT DISTINCT FROM k.OriginAirportID AND k.LoadedAt = e.last_loaded
  GROUP BY ALL
)
SELECT e.FlightDate, e.Carrier, e.FlightNum, e.OriginAirportID,
       f.dep AS first_dep, f.arr AS first_arr, l.dep AS last_dep, l.arr AS last_arr,
       e.first_loaded, e.last_loaded
FROM ends e
JOIN f ON e.FlightDate = f.FlightDate AND e.Carrier = f.Carrier AND e.FlightNum = f.FlightNum
      AND e.OriginAirportID IS NOT DISTINCT FROM f.OriginAirportID
JOIN l ON e.FlightDate = l.FlightDate AND e.Carrier = l.Carrier AND e.FlightNum = l.FlightNum
      AND e.OriginAirportID IS NOT DISTINCT FROM l.OriginAirportID
WHERE f.nv = 1 AND l.nv = 1
  AND (f.dep IS DISTINCT FROM l.dep OR f.arr IS DISTINCT FROM l.arr)
