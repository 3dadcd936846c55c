WITH hdr AS (SELECT lower(line) AS h FROM flight_lines ORDER BY line_no LIMIT 1),
kept AS (
  SELECT line_no, string_split(line, ',') AS f FROM flight_lines
  WHERE lower(line) <> (SELECT h FROM hdr)
    AND len(string_split(line, ',')) >= 29 AND upper(string_split(line, ',')[10]) <> 'NA'),
rec AS (
  SELECT line_no, f[10] AS flight_num, f[17] AS origin, f[18] AS dest,
    coalesce(CASE WHEN regexp_full_match(f[15], '[+-]?[0-9]+') THEN TRY_CAST(f[15] AS BIGINT) END, 0) AS arr_delay, coalesce(CASE WHEN regexp_full_match(f[16], '[+-]?[0-9]+') THEN TRY_CAST(f[16] AS BIGINT) END, 0) AS dep_delay, coalesce(CASE WHEN regexp_full_match(f[25], '[+-]?[0-9]+') THEN TRY_CAST(f[25] AS BIGINT) END, 0) AS carrier_delay, coalesce(CASE WHEN regexp_full_match(f[26], '[+-]?[0-9]+') THEN TRY_CAST(f[26] AS BIGINT) END, 0) AS weather_delay,
    coalesce(CASE WHEN regexp_full_match(f[27], '[+-]?[0-9]+') THEN TRY_CAST(f[27] AS BIGINT) END, 0) AS nas_delay, coalesce(CASE WHEN regexp_full_match(f[28], '[+-]?[0-9]+') THEN TRY_CAST(f[28] AS BIGINT) END, 0) AS security_delay, coalesce(CASE WHEN regexp_full_match(f[29], '[+-]?[0-9]+') THEN TRY_CAST(f[29] AS BIGINT) END, 0) AS late_aircraft_delay
  FROM kept)
SELECT count(DISTINCT flight_num) AS keys FROM rec
