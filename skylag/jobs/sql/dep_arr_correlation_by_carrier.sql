-- Correlation and slope of arrival on departure delay per carrier, from exact
-- integer sums combined before a single rounding to double.
WITH flights_once AS (SELECT DISTINCT * FROM flights),
s AS (
  SELECT Carrier,
         count(*) FILTER (WHERE DepDelay IS NOT NULL AND ArrDelay IS NOT NULL)::BIGINT AS pairs,
         sum(CASE WHEN DepDelay IS NOT NULL AND ArrDelay IS NOT NULL THEN DepDelay::HUGEINT END) AS sx,
         sum(CASE WHEN DepDelay IS NOT NULL AND ArrDelay IS NOT NULL THEN ArrDelay::HUGEINT END) AS sy,
         sum(CASE WHEN DepDelay IS NOT NULL AND ArrDelay IS NOT NULL THEN DepDelay::HUGEINT * DepDelay END) AS sxx,
         sum(CASE WHEN DepDelay IS NOT NULL AND ArrDelay IS NOT NULL THEN ArrDelay::HUGEINT * ArrDelay END) AS syy,
         sum(CASE WHEN DepDelay IS NOT NULL AND ArrDelay IS NOT NULL THEN DepDelay::HUGEINT * ArrDelay END) AS sxy
  FROM flights_once GROUP BY Carrier
), c AS (
  SELECT Carrier, pairs,
         CAST(pairs * sxy - sx * sy AS DOUBLE) AS cxy,
         CAST(pairs * sxx - sx * sx AS DOUBLE) AS vx,
         CAST(pairs * syy - sy * sy AS DOUBLE) AS vy
  FROM s
)
SELECT Carrier, pairs,
       CASE WHEN pairs >= 2 AND vx > 0 AND vy > 0 THEN cxy / sqrt(vx * vy) END AS correlation,
       CASE WHEN vx > 0 THEN cxy / vx END AS slope
FROM c
