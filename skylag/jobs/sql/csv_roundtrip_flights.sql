-- Every row of the curated table, as written and read back.
SELECT * FROM flights
