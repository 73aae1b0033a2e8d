-- Raw rows with no NULL in any column.
SELECT * FROM raw_flight_data
WHERE DayofMonth IS NOT NULL AND DayOfWeek IS NOT NULL AND Carrier IS NOT NULL
  AND FlightNum IS NOT NULL AND OriginAirportID IS NOT NULL AND DestAirportID IS NOT NULL
  AND DepDelay IS NOT NULL AND ArrDelay IS NOT NULL AND FlightDate IS NOT NULL AND LoadedAt IS NOT NULL
