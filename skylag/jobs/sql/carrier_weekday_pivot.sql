-- Mean arrival delay per carrier, one column per weekday.
WITH flights_once AS (SELECT DISTINCT * FROM flights)
SELECT Carrier,
  avg(ArrDelay) FILTER (WHERE DayOfWeek = 1) AS d1, avg(ArrDelay) FILTER (WHERE DayOfWeek = 2) AS d2,
  avg(ArrDelay) FILTER (WHERE DayOfWeek = 3) AS d3, avg(ArrDelay) FILTER (WHERE DayOfWeek = 4) AS d4,
  avg(ArrDelay) FILTER (WHERE DayOfWeek = 5) AS d5, avg(ArrDelay) FILTER (WHERE DayOfWeek = 6) AS d6,
  avg(ArrDelay) FILTER (WHERE DayOfWeek = 7) AS d7
FROM flights_once WHERE DayOfWeek BETWEEN 1 AND 7 GROUP BY Carrier
