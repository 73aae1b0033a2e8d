-- Row counts after each cleaning step.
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
),
both_all AS (SELECT * FROM raw_typed INTERSECT SELECT DayofMonth, DayOfWeek, Carrier, FlightNum, OriginAirportID, DestAirportID,
         DepDelay, ArrDelay, FlightDate FROM flights),
split AS (SELECT CAST(('0x' || substr(md5(concat_ws('|', '42', DayofMonth, DayOfWeek, Carrier, FlightNum,
    OriginAirportID, DestAirportID, DepDelay, ArrDelay, strftime(FlightDate, '%Y-%m-%d'))), 1, 8)) AS BIGINT) % 100 AS bucket FROM clean)
SELECT
  (SELECT count(*) FROM raw_flight_data)::BIGINT AS raw_rows,
  (SELECT count(*) FROM flights)::BIGINT AS curated_rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_flight_data) d)::BIGINT AS raw_distinct,
  (SELECT count(*) FROM raw_flight_data WHERE DayofMonth IS NOT NULL AND DayOfWeek IS NOT NULL
     AND Carrier IS NOT NULL AND FlightNum IS NOT NULL AND OriginAirportID IS NOT NULL
     AND DestAirportID IS NOT NULL AND DepDelay IS NOT NULL AND ArrDelay IS NOT NULL
     AND FlightDate IS NOT NULL AND LoadedAt IS NOT NULL)::BIGINT AS raw_without_nulls,
  (SELECT count(*) FROM both_all)::BIGINT AS both_sources,
  (SELECT count(*) FROM clean)::BIGINT AS clean_rows,
  (SELECT count(*) FROM split WHERE bucket < 80)::BIGINT AS train_rows,
  (SELECT count(*) FROM split WHERE bucket >= 80)::BIGINT AS test_rows
