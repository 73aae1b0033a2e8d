-- Raw rows per day count from flight date to UTC load date.
SELECT CAST(date_diff('day', FlightDate, CAST(timezone('UTC', LoadedAt) AS DATE)) AS INTEGER) AS lag_days,
       count(*)::BIGINT AS "rows"
FROM raw_flight_data GROUP BY 1
