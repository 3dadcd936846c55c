WITH hdr AS (SELECT lower(line) AS h FROM flight_lines ORDER BY line_no LIMIT 1),
kept AS (
  SELECT line_no, string_split(line, ',') AS f FROM flight_lines
  WHERE lower(line) <> (SELECT h FROM hdr)
    AND len(string_split(line, ',')) >= 29 AND upper(string_split(line, ',')[10]) <> 'NA'),
agg AS (
  SELECT f[9] AS carrier, count(*) AS flights,
  count(*) FILTER (WHERE coalesce(CASE WHEN regexp_full_match(f[15], '[+-]?[0-9]+') THEN TRY_CAST(f[15] AS BIGINT) END, 0) >= 15) AS delayed,
  CAST(sum(coalesce(CASE WHEN regexp_full_match(f[25], '[+-]?[0-9]+') THEN TRY_CAST(f[25] AS BIGINT) END, 0)) AS BIGINT) AS carrier_minutes,
  CAST(sum(coalesce(CASE WHEN regexp_full_match(f[26], '[+-]?[0-9]+') THEN TRY_CAST(f[26] AS BIGINT) END, 0)) AS BIGINT) AS weather_minutes,
  CAST(sum(coalesce(CASE WHEN regexp_full_match(f[27], '[+-]?[0-9]+') THEN TRY_CAST(f[27] AS BIGINT) END, 0)) AS BIGINT) AS nas_minutes,
  CAST(sum(coalesce(CASE WHEN regexp_full_match(f[28], '[+-]?[0-9]+') THEN TRY_CAST(f[28] AS BIGINT) END, 0)) AS BIGINT) AS security_minutes,
  CAST(sum(coalesce(CASE WHEN regexp_full_match(f[29], '[+-]?[0-9]+') THEN TRY_CAST(f[29] AS BIGINT) END, 0)) AS BIGINT) AS late_aircraft_minutes
  FROM kept GROUP BY ALL)
SELECT *, CASE WHEN greatest(carrier_minutes, weather_minutes, nas_minutes, security_minutes, late_aircraft_minutes) <= 0 THEN NULL WHEN carrier_minutes = greatest(carrier_minutes, weather_minutes, nas_minutes, security_minutes, late_aircraft_minutes) THEN 'carrier' WHEN weather_minutes = greatest(carrier_minutes, weather_minutes, nas_minutes, security_minutes, late_aircraft_minutes) THEN 'weather' WHEN nas_minutes = greatest(carrier_minutes, weather_minutes, nas_minutes, security_minutes, late_aircraft_minutes) THEN 'nas' WHEN security_minutes = greatest(carrier_minutes, weather_minutes, nas_minutes, security_minutes, late_aircraft_minutes) THEN 'security' WHEN late_aircraft_minutes = greatest(carrier_minutes, weather_minutes, nas_minutes, security_minutes, late_aircraft_minutes) THEN 'late_aircraft' END AS top_cause FROM agg
