WITH s AS (SELECT line_id, file_path, line, string_split(line, ',') AS f FROM swipe_lines),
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
  SELECT min(line_id) AS line_id, arg_min(file_date, line_id) AS file_date, any_value(seq) AS seq,
         any_value(emp_id) AS emp_id, any_value(swipe_ts) AS swipe_ts, any_value(is_entry) AS is_entry
  FROM t WHERE n >= 6 AND seq IS NOT NULL AND emp_id IS NOT NULL AND swipe_ts IS NOT NULL GROUP BY line),
hdr AS (SELECT lower(line) AS h FROM roster_lines ORDER BY line_no LIMIT 1),
r AS (SELECT string_split(line, ',') AS f FROM roster_lines WHERE lower(line) <> (SELECT h FROM hdr)),
eligible AS (
  SELECT DISTINCT CAST(f[2] AS BIGINT) AS emp_id FROM r
  WHERE len(f) >= 11 AND regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
    AND coalesce(regexp_replace(f[11], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') NOT IN ('Inside Sales', 'Agency Staff'), true)
    AND coalesce(regexp_replace(f[10], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') <> 'Fraud Analysis', true)),
own AS (SELECT * FROM valid WHERE emp_id IN (SELECT emp_id FROM eligible)),
nxt AS (
  SELECT *, lead(is_entry) OVER w AS next_entry, lead(swipe_ts) OVER w AS left_at FROM own
  WINDOW w AS (PARTITION BY emp_id ORDER BY seq, swipe_ts, line_id)),
stays AS (
  SELECT * FROM nxt WHERE is_entry AND NOT next_entry AND left_at >= swipe_ts AND left_at <= swipe_ts + INTERVAL 16 HOURS),
flagged AS (
  SELECT *, coalesce(swipe_ts > lag(left_at) OVER w + INTERVAL 6 HOURS, true) AS opens FROM stays
  WINDOW w AS (PARTITION BY emp_id ORDER BY seq, swipe_ts, line_id)),
numbered AS (
  SELECT *, count(*) FILTER (opens) OVER (PARTITION BY emp_id ORDER BY seq, swipe_ts, line_id ROWS UNBOUNDED PRECEDING) AS shift,
    row_number() OVER (PARTITION BY emp_id ORDER BY seq, swipe_ts, line_id) AS place FROM flagged)
SELECT arg_min(line_id, place) AS line_id, emp_id AS empid, arg_min(swipe_ts, place) AS started_at, arg_max(left_at, place) AS ended_at,
  count(*) AS stays, CAST(sum(epoch_ms(left_at) - epoch_ms(swipe_ts)) // 60000 AS BIGINT) AS minutes
FROM numbered GROUP BY emp_id, shift
