WITH known AS (
    SELECT DISTINCT * FROM flights
), both_feeds AS (
    SELECT
        r.Carrier IS DISTINCT FROM k.Carrier AS f1,
        r.DayofMonth IS DISTINCT FROM k.DayofMonth AS f2,
        r.DayOfWeek IS DISTINCT FROM k.DayOfWeek AS f3,
        r.DestAirportID IS DISTINCT FROM k.DestAirportID AS f4,
        CASE WHEN regexp_full_match(trim(r.DepDelay, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+')
             THEN TRY_CAST(trim(r.DepDelay, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS INTEGER) END
            IS DISTINCT FROM k.DepDelay AS f5,
        CASE WHEN regexp_full_match(trim(r.ArrDelay, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+')
             THEN TRY_CAST(trim(r.ArrDelay, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS INTEGER) END
            IS DISTINCT FROM k.ArrDelay AS f6
    FROM raw_flight_data r
    JOIN known k
      ON r.FlightDate = k.FlightDate AND r.FlightNum = k.FlightNum AND r.OriginAirportID = k.OriginAirportID
     AND upper(trim(r.Carrier, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) = k.Carrier
), masks AS (
    SELECT *, f1::INT + f2::INT + f3::INT + f4::INT + f5::INT + f6::INT AS n FROM both_feeds
)
SELECT 'Carrier' AS field, count(*) AS compared, count_if(f1) AS differing, count_if(f1 AND n = 1) AS only_difference FROM masks
UNION ALL SELECT 'DayofMonth', count(*), count_if(f2), count_if(f2 AND n = 1) FROM masks
UNION ALL SELECT 'DayOfWeek', count(*), count_if(f3), count_if(f3 AND n = 1) FROM masks
UNION ALL SELECT 'DestAirportID', count(*), count_if(f4), count_if(f4 AND n = 1) FROM masks
UNION ALL SELECT 'DepDelay', count(*), count_if(f5), count_if(f5 AND n = 1) FROM masks
UNION ALL SELECT 'ArrDelay', count(*), count_if(f6), count_if(f6 AND n = 1) FROM masks
