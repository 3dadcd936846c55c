WITH hdr AS (SELECT lower(line) AS h FROM flight_lines ORDER BY line_no LIMIT 1),
f AS (
  SELECT string_split(line, ',') AS f FROM flight_lines
  WHERE lower(line) <> (SELECT h FROM hdr)
    AND len(string_split(line, ',')) >= 29 AND upper(string_split(line, ',')[10]) <> 'NA'),
n AS (
  SELECT f[17] AS origin, f[18] AS dest, TRY_CAST(f[1] || '-' || f[2] || '-' || f[3] AS DATE) AS day,
    CASE WHEN regexp_full_match(f[6], '[+-]?[0-9]+') THEN TRY_CAST(f[6] AS BIGINT) END AS dep,
    CASE WHEN regexp_full_match(f[8], '[+-]?[0-9]+') THEN TRY_CAST(f[8] AS BIGINT) END AS arr,
    CASE WHEN regexp_full_match(f[15], '[+-]?[0-9]+') THEN TRY_CAST(f[15] AS BIGINT) END AS arr_delay,
    CASE WHEN regexp_full_match(f[16], '[+-]?[0-9]+') THEN TRY_CAST(f[16] AS BIGINT) END AS dep_delay
  FROM f),
t AS (
  SELECT origin, dest, arr_delay, dep_delay,
    epoch(day) // 60 + dep // 100 * 60 + dep % 100 AS departs,
    epoch(day) // 60 + arr // 100 * 60 + arr % 100 + CASE WHEN arr < dep THEN 1440 ELSE 0 END AS arrives
  FROM n WHERE day IS NOT NULL AND dep BETWEEN 0 AND 2400 AND dep % 100 < 60 AND arr BETWEEN 0 AND 2400 AND arr % 100 < 60),
pairs AS (
  SELECT a.dest AS airport, coalesce(b.departs + b.dep_delay - a.arrives - a.arr_delay >= 30, false) AS kept
  FROM t a JOIN t b ON a.dest = b.origin AND b.departs BETWEEN a.arrives + 30 AND a.arrives + 180)
SELECT airport, count(*) AS connections, count(*) FILTER (NOT kept) AS missed, count(*) FILTER (NOT kept) / count(*) AS missed_share
FROM pairs GROUP BY airport
