-- Distinct nine-column rows present in both feeds; NULL equals NULL.
WITH raw_typed AS (
  SELECT DayofMonth, DayOfWeek, Carrier, FlightNum, OriginAirportID, DestAirportID,
         TRY_CAST(NULLIF(regexp_extract(DepDelay, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS INTEGER) AS DepDelay,
         TRY_CAST(NULLIF(regexp_extract(ArrDelay, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS INTEGER) AS ArrDelay,
         FlightDate
  FROM raw_flight_data
)
SELECT * FROM raw_typed INTERSECT SELECT DayofMonth, DayOfWeek, Carrier, FlightNum, OriginAirportID, DestAirportID,
         DepDelay, ArrDelay, FlightDate FROM flights
