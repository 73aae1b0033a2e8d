-- The carrier dictionary: index by descending count, ties by code.
WITH raw_typed AS (
  SELECT DayofMonth, DayOfWeek, Carrier, FlightNum, OriginAirportID, DestAirportID,
         TRY_CAST(NULLIF(regexp_extract(DepDelay, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS INTEGER) AS DepDelay,
         TRY_CAST(NULLIF(regexp_extract(ArrDelay, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS INTEGER) AS ArrDelay,
         FlightDate
  FROM raw_flight_data
), both_feeds AS (
  SELECT * FROM raw_typed INTERSECT SELECT DayofMonth, DayOfWeek, Carrier, FlightNum, OriginAirportID, DestAirportID,
         DepDelay, ArrDelay, FlightDate FROM flights
), clean AS (
  SELECT * FROM both_feeds WHERE DayofMonth IS NOT NULL AND DayOfWeek IS NOT NULL AND Carrier IS NOT NULL
  AND FlightNum IS NOT NULL AND OriginAirportID IS NOT NULL AND DestAirportID IS NOT NULL
  AND DepDelay IS NOT NULL AND ArrDelay IS NOT NULL AND FlightDate IS NOT NULL
)
SELECT Carrier,
       CAST(row_number() OVER (ORDER BY count(*) DESC, Carrier COLLATE "C") - 1 AS DOUBLE) AS carrier_index,
       count(*)::BIGINT AS "rows"
FROM clean GROUP BY Carrier
