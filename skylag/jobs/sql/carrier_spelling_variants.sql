-- Raw carrier texts that are not clean codes, with the code they stand for.
SELECT Carrier AS carrier_text,
       CASE WHEN regexp_full_match(upper(trim(Carrier)), '[A-Z0-9]{2}') THEN upper(trim(Carrier)) END AS normalized,
       count(*)::BIGINT AS "rows"
FROM raw_flight_data
WHERE Carrier IS NOT NULL AND NOT regexp_full_match(Carrier, '[A-Z0-9]{2}')
GROUP BY Carrier
