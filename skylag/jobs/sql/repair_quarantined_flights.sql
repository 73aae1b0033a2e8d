-- Rejected records compared with every flight of their day; the one best match mends them.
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
), unused AS (
  SELECT DayofMonth, DayOfWeek, upper(trim(Carrier)) AS Carrier, FlightNum, OriginAirportID, DestAirportID,
         TRY_CAST(NULLIF(regexp_extract(DepDelay, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS INTEGER) AS DepDelay, TRY_CAST(NULLIF(regexp_extract(ArrDelay, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS INTEGER) AS ArrDelay, FlightDate, LoadedAt
  FROM checked WHERE reason IS NULL
),
rejected AS (
  SELECT *, row_number() OVER () AS id, upper(trim(Carrier)) AS code FROM checked WHERE reason IS NOT NULL
), compared AS (
  SELECT r.id, r.LoadedAt, r.reason,
    coalesce(r.code = f.Carrier, false)::INT + coalesce(r.FlightNum = f.FlightNum, false)::INT
      + coalesce(r.OriginAirportID = f.OriginAirportID, false)::INT + coalesce(r.DestAirportID = f.DestAirportID, false)::INT AS agree,
    f.DayofMonth, f.DayOfWeek, f.Carrier, f.FlightNum, f.OriginAirportID, f.DestAirportID, f.FlightDate,
    CASE WHEN r.DepDelay IS NULL OR lower(trim(r.DepDelay)) IN ('', 'na', 'n/a', 'null') THEN NULL ELSE coalesce(TRY_CAST(NULLIF(regexp_extract(r.DepDelay, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS INTEGER), f.DepDelay) END AS DepDelay,
    CASE WHEN r.ArrDelay IS NULL OR lower(trim(r.ArrDelay)) IN ('', 'na', 'n/a', 'null') THEN NULL ELSE coalesce(TRY_CAST(NULLIF(regexp_extract(r.ArrDelay, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS INTEGER), f.ArrDelay) END AS ArrDelay
  FROM rejected r JOIN (SELECT DISTINCT * FROM flights) f ON r.FlightDate = f.FlightDate
), best AS (
  SELECT *, max(agree) OVER (PARTITION BY id) AS most, count(*) OVER (PARTITION BY id, agree) AS equal FROM compared
)
SELECT DayofMonth, DayOfWeek, Carrier, FlightNum, OriginAirportID, DestAirportID, DepDelay, ArrDelay, FlightDate, LoadedAt, reason
FROM best
WHERE agree = most AND agree >= 3 AND equal = 1
  AND FlightNum > 0 AND regexp_full_match(Carrier, '[A-Z0-9]{2}')
  AND DayofMonth = day(FlightDate) AND DayOfWeek = isodow(FlightDate) AND OriginAirportID <> DestAirportID
  AND OriginAirportID IN (SELECT airport_id FROM airports) AND DestAirportID IN (SELECT airport_id FROM airports)
