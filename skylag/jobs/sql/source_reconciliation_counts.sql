-- Distinct nine-column rows in both feeds, only raw, only curated.
WITH raw_typed AS (
  SELECT DayofMonth, DayOfWeek, Carrier, FlightNum, OriginAirportID, DestAirportID,
         TRY_CAST(NULLIF(regexp_extract(DepDelay, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS INTEGER) AS DepDelay,
         TRY_CAST(NULLIF(regexp_extract(ArrDelay, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS INTEGER) AS ArrDelay,
         FlightDate
  FROM raw_flight_data
),
r AS (SELECT DISTINCT * FROM raw_typed),
c AS (SELECT DISTINCT * FROM (SELECT DayofMonth, DayOfWeek, Carrier, FlightNum, OriginAirportID, DestAirportID,
         DepDelay, ArrDelay, FlightDate FROM flights) x),
b AS (SELECT * FROM r INTERSECT SELECT * FROM c)
SELECT 'both' AS status, (SELECT count(*) FROM b)::BIGINT AS "rows"
UNION ALL SELECT 'raw_only', ((SELECT count(*) FROM r) - (SELECT count(*) FROM b))::BIGINT
UNION ALL SELECT 'curated_only', ((SELECT count(*) FROM c) - (SELECT count(*) FROM b))::BIGINT
