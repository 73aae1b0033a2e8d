-- Raw rows passing the differently bracketed delay check.
WITH t AS (SELECT *, TRY_CAST(NULLIF(regexp_extract(DepDelay, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS INTEGER) AS d, TRY_CAST(NULLIF(regexp_extract(ArrDelay, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS INTEGER) AS a FROM raw_flight_data)
SELECT DayofMonth, DayOfWeek, Carrier, FlightNum, OriginAirportID, DestAirportID, DepDelay, ArrDelay,
       FlightDate, LoadedAt
FROM t
WHERE (d IS NOT NULL AND d >= 0) OR (d < 0 AND a IS NOT NULL AND a >= 0) OR a < 0
