-- Each distinct delay text, the minutes it reads as, and its cells.
WITH t AS (
  SELECT DepDelay AS delay_text FROM raw_flight_data
  UNION ALL SELECT ArrDelay FROM raw_flight_data
)
SELECT delay_text, TRY_CAST(NULLIF(regexp_extract(delay_text, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS INTEGER) AS minutes, count(*)::BIGINT AS cells
FROM t WHERE delay_text IS NOT NULL GROUP BY delay_text
