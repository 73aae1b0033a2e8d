-- Final state of the running per-carrier arrival delay over the raw feed.
WITH t AS (
  SELECT upper(trim(Carrier)) AS carrier,
         TRY_CAST(NULLIF(regexp_extract(ArrDelay, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS INTEGER) AS arr
  FROM raw_flight_data WHERE Carrier IS NOT NULL
)
SELECT carrier, count(*)::BIGINT AS records, count(arr)::BIGINT AS arr_rows, avg(arr) AS mean_arr_delay
FROM t GROUP BY carrier
