-- Arrival delays per carrier in 15-minute buckets.
WITH flights_once AS (SELECT DISTINCT * FROM flights)
SELECT Carrier, CAST(floor(ArrDelay / 15.0) * 15 AS INTEGER) AS bucket_start, count(*)::BIGINT AS flights
FROM flights_once WHERE ArrDelay IS NOT NULL GROUP BY ALL
