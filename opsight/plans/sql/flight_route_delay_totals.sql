WITH hdr AS (SELECT lower(line) AS h FROM flight_lines ORDER BY line_no LIMIT 1),
kept AS (
  SELECT line_no, string_split(line, ',') AS f FROM flight_lines
  WHERE lower(line) <> (SELECT h FROM hdr)
    AND len(string_split(line, ',')) >= 29 AND upper(string_split(line, ',')[10]) <> 'NA')
SELECT f[17] AS origin, f[18] AS dest, count(*) AS flights, count(*) FILTER (WHERE f[22] = '1') AS cancelled,
  CAST(coalesce(sum(CASE WHEN regexp_full_match(f[15], '[+-]?[0-9]+') THEN TRY_CAST(f[15] AS BIGINT) END), 0) AS BIGINT) AS arr_delay_sum,
  avg(CASE WHEN regexp_full_match(f[15], '[+-]?[0-9]+') THEN TRY_CAST(f[15] AS BIGINT) END) AS arr_delay_avg
FROM kept GROUP BY ALL
