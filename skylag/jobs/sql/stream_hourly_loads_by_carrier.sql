-- Final state of the hourly load counts per carrier.
SELECT time_bucket(INTERVAL 1 HOUR, LoadedAt) AS window_start,
       upper(trim(Carrier)) AS carrier,
       count(*)::BIGINT AS "rows",
       count(*) FILTER (WHERE TRY_CAST(NULLIF(regexp_extract(ArrDelay, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS INTEGER) IS NULL)::BIGINT AS no_arrival
FROM raw_flight_data
GROUP BY ALL
