-- One copy of each whole raw row.
SELECT DISTINCT * FROM raw_flight_data
