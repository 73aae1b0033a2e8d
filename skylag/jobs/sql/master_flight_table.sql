-- Every curated flight, and the latest valid delivery of flights the curated table lacks.
WITH checked AS (
  SELECT r.*,
    CASE
      WHEN NOT coalesce(FlightNum > 0, false) THEN 'flight_number'
      WHEN Carrier IS NULL OR NOT regexp_full_match(upper(trim(Carrier)), '[A-Z0-9]{2}') THEN 'carrier'
      WHEN NOT coalesce(DayofMonth = day(FlightDate) AND DayOfWeek = isodow(FlightDate), false) THEN 'day_fields'
      WHEN NOT coalesce(OriginAirportID <> DestAirportID
                        AND OriginAirportID IN (SELECT airport_id FROM airports)
                        AND DestAirportID IN (SELECT airport_id FROM airports), false) THEN 'airport'
      WHEN NOT (((DepDelay IS NULL OR lower(trim(DepDelay)) IN ('', 'na', 'n/a', 'null')) OR TRY_CAST(NULLIF(regexp_extract(DepDelay, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS INTEGER) IS NOT NULL)
                AND ((ArrDelay IS NULL OR lower(trim(ArrDelay)) IN ('', 'na', 'n/a', 'null')) OR TRY_CAST(NULLIF(regexp_extract(ArrDelay, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS INTEGER) IS NOT NULL)) THEN 'delay'
    END AS reason
  FROM raw_flight_data r
), valid AS (
  SELECT DayofMonth, DayOfWeek, upper(trim(Carrier)) AS Carrier, FlightNum, OriginAirportID, DestAirportID,
         TRY_CAST(NULLIF(regexp_extract(DepDelay, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS INTEGER) AS DepDelay, TRY_CAST(NULLIF(regexp_extract(ArrDelay, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS INTEGER) AS ArrDelay, FlightDate, LoadedAt
  FROM checked WHERE reason IS NULL
),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY FlightDate, Carrier, FlightNum, OriginAirportID
    ORDER BY LoadedAt DESC, DestAirportID DESC NULLS LAST, DepDelay DESC NULLS LAST, ArrDelay DESC NULLS LAST) AS rn
  FROM valid
)
SELECT DISTINCT DayofMonth, DayOfWeek, Carrier, FlightNum, OriginAirportID, DestAirportID, DepDelay, ArrDelay, FlightDate, 'curated' AS source
FROM flights
UNION ALL
SELECT DayofMonth, DayOfWeek, Carrier, FlightNum, OriginAirportID, DestAirportID, DepDelay, ArrDelay, FlightDate, 'raw'
FROM ranked r
WHERE rn = 1 AND NOT EXISTS (
  SELECT 1 FROM flights f
  WHERE f.FlightDate = r.FlightDate AND f.Carrier = r.Carrier AND f.FlightNum = r.FlightNum AND f.OriginAirportID = r.OriginAirportID)
