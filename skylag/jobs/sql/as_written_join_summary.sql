-- Per ArrDelay value among test rows: n, n squared, and the joined totals.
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
test AS (SELECT * FROM clean WHERE CAST(('0x' || substr(md5(concat_ws('|', '42', DayofMonth, DayOfWeek, Carrier, FlightNum,
    OriginAirportID, DestAirportID, DepDelay, ArrDelay, strftime(FlightDate, '%Y-%m-%d'))), 1, 8)) AS BIGINT) % 100 >= 80)
SELECT ArrDelay, count(*)::BIGINT AS test_rows, (count(*) * count(*))::BIGINT AS joined_rows,
       CAST(count(*) * (sum(DepDelay) + count(*) * ArrDelay) AS DOUBLE) AS total_sum
FROM test GROUP BY ArrDelay
