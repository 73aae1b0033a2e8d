-- Every raw row, tagged late when loaded more than two days after its flight date (UTC).
SELECT *, date_diff('day', FlightDate, CAST(timezone('UTC', LoadedAt) AS DATE)) > 2 AS late
FROM raw_flight_data
