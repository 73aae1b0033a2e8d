-- Exact arrival-delay percentiles per carrier: the smallest value with
-- at least ceil(q * n) values at or below it.
WITH flights_once AS (SELECT DISTINCT * FROM flights),
c AS (
  SELECT Carrier, ArrDelay, count(*) AS k FROM flights_once WHERE ArrDelay IS NOT NULL GROUP BY ALL
), w AS (
  SELECT Carrier, ArrDelay,
         sum(k) OVER (PARTITION BY Carrier ORDER BY ArrDelay ROWS UNBOUNDED PRECEDING) AS cum,
         sum(k) OVER (PARTITION BY Carrier) AS n
  FROM c
)
SELECT Carrier, CAST(max(n) AS BIGINT) AS arr_rows,
       CAST(min(ArrDelay) FILTER (WHERE cum >= ceil(0.5 * n)) AS INTEGER) AS p50,
       CAST(min(ArrDelay) FILTER (WHERE cum >= ceil(0.9 * n)) AS INTEGER) AS p90,
       CAST(min(ArrDelay) FILTER (WHERE cum >= ceil(0.99 * n)) AS INTEGER) AS p99
FROM w GROUP BY Carrier
