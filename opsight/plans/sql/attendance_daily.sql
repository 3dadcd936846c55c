WITH hdr AS (SELECT lower(line) AS h FROM roster_lines ORDER BY line_no LIMIT 1),
r AS (SELECT string_split(line, ',') AS f FROM roster_lines WHERE lower(line) <> (SELECT h FROM hdr)),
eligible AS (
  SELECT DISTINCT CAST(f[2] AS BIGINT) AS emp_id FROM r
  WHERE len(f) >= 11 AND regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
    AND coalesce(regexp_replace(f[11], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') NOT IN ('Inside Sales', 'Agency Staff'), true)
    AND coalesce(regexp_replace(f[10], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') <> 'Fraud Analysis', true)),
s AS (SELECT line_id, file_path, line, string_split(line, ',') AS f FROM swipe_lines ),
t AS (
  SELECT line_id, file_path, line, len(f) AS n,
    CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS seq,
    CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN TRY_CAST(f[4] AS BIGINT) END AS emp_id,
    CASE WHEN regexp_full_match(f[5], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}')
         THEN TRY_STRPTIME(f[5], '%Y-%m-%d %H:%M:%S.%g') END AS swipe_ts,
    coalesce(lower(f[6]) = 'in', false) AS is_entry,
    TRY_CAST(regexp_extract(file_path, '([0-9]{4}-[0-9]{2}-[0-9]{2})[^/]*$', 1) AS DATE) AS file_date
  FROM s),
valid AS (
  SELECT line_id, file_date, seq, emp_id, swipe_ts, is_entry
  FROM t WHERE n >= 6 AND seq IS NOT NULL AND emp_id IS NOT NULL AND swipe_ts IS NOT NULL),
days AS (
  SELECT CAST(swipe_ts AS DATE) AS entrydate, emp_id AS empid,
         arg_min(swipe_ts, seq) FILTER (WHERE is_entry) AS indate,
         arg_max(swipe_ts, seq) FILTER (WHERE NOT is_entry) AS outdate,
         count(*) FILTER (WHERE is_entry) AS entries, count(*) FILTER (WHERE NOT is_entry) AS exits
  FROM valid WHERE CAST(swipe_ts AS DATE) = DATE '2024-03-14' AND file_date IN (DATE '2024-03-14', DATE '2024-03-15') AND emp_id IN (SELECT emp_id FROM eligible) GROUP BY ALL),
att AS (SELECT entrydate, empid, indate, outdate,
         CAST(trunc((epoch_ms(outdate) - epoch_ms(indate)) / 60000.0) AS DOUBLE) AS duration
  FROM days WHERE indate IS NOT NULL AND outdate IS NOT NULL)
SELECT * FROM att
