-- Per origin airport: distinct nine-column rows in both feeds, only raw, only curated.
WITH raw_typed AS (
  SELECT DayofMonth, DayOfWeek, Carrier, FlightNum, OriginAirportID, DestAirportID,
         TRY_CAST(NULLIF(regexp_extract(DepDelay, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS INTEGER) AS DepDelay,
         TRY_CAST(NULLIF(regexp_extract(ArrDelay, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS INTEGER) AS ArrDelay,
         FlightDate
  FROM raw_flight_data
),
r AS (SELECT DISTINCT * FROM raw_typed),
c AS (SELECT DISTINCT DayofMonth, DayOfWeek, Carrier, FlightNum, OriginAirportID, DestAirportID,
                      DepDelay, ArrDelay, FlightDate FROM flights),
b AS (SELECT * FROM r INTERSECT SELECT * FROM c),
ro AS (SELECT * FROM r EXCEPT SELECT * FROM c),
co AS (SELECT * FROM c EXCEPT SELECT * FROM r),
tagged AS (
  SELECT OriginAirportID, 1 AS b, 0 AS ro, 0 AS co FROM b
  UNION ALL SELECT OriginAirportID, 0, 1, 0 FROM ro
  UNION ALL SELECT OriginAirportID, 0, 0, 1 FROM co
)
SELECT OriginAirportID, sum(b)::BIGINT AS both, sum(ro)::BIGINT AS raw_only, sum(co)::BIGINT AS curated_only
FROM tagged GROUP BY OriginAirportID
