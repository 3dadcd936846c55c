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
nxt AS (
  SELECT *, lead(is_entry) OVER w AS next_entry, lead(swipe_ts) OVER w AS left_at FROM valid
  WINDOW w AS (PARTITION BY emp_id ORDER BY seq, swipe_ts, line_id)),
stays AS (
  SELECT * FROM nxt WHERE is_entry AND NOT next_entry AND left_at >= swipe_ts AND left_at <= swipe_ts + INTERVAL 16 HOURS),
-- The number inside is largest right after an entry or at the start of an hour.
moments AS (SELECT DISTINCT swipe_ts AS moment FROM stays WHERE left_at > swipe_ts UNION SELECT DISTINCT unnest(generate_series(date_trunc('hour', swipe_ts) + INTERVAL 1 HOUR, left_at, INTERVAL 1 HOUR)) FROM stays),
inside AS (SELECT moment, count(*) AS n FROM moments JOIN stays ON swipe_ts <= moment AND moment < left_at GROUP BY moment)
SELECT date_trunc('hour', moment) AS hour, max(n) AS peak FROM inside GROUP BY ALL
