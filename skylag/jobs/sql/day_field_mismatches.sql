-- Raw rows whose day fields disagree with the flight date, per problem.
SELECT 'day_of_month_null' AS problem, count(*) FILTER (WHERE DayofMonth IS NULL)::BIGINT AS "rows" FROM raw_flight_data
UNION ALL SELECT 'day_of_month_wrong', count(*) FILTER (WHERE DayofMonth IS NOT NULL AND DayofMonth <> day(FlightDate))::BIGINT FROM raw_flight_data
UNION ALL SELECT 'day_of_week_out_of_range', count(*) FILTER (WHERE DayOfWeek IS NULL OR DayOfWeek NOT BETWEEN 1 AND 7)::BIGINT FROM raw_flight_data
UNION ALL SELECT 'day_of_week_wrong', count(*) FILTER (WHERE DayOfWeek BETWEEN 1 AND 7 AND DayOfWeek <> isodow(FlightDate))::BIGINT FROM raw_flight_data
