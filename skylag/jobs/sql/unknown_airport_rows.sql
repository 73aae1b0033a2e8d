-- Airport ids of the raw feed that the airport table does not know.
WITH e AS (
  SELECT OriginAirportID AS airport_id, 1 AS o, 0 AS d FROM raw_flight_data
  UNION ALL SELECT DestAirportID, 0, 1 FROM raw_flight_data
)
SELECT airport_id, sum(o)::BIGINT AS as_origin, sum(d)::BIGINT AS as_destination
FROM e WHERE airport_id IS NOT NULL AND airport_id NOT IN (SELECT airport_id FROM airports WHERE airport_id IS NOT NULL)
GROUP BY airport_id
