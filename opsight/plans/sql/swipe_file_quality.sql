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
  FROM t WHERE n >= 6 AND seq IS NOT NULL AND emp_id IS NOT NULL AND swipe_ts IS NOT NULL GROUP BY line)
SELECT file_date, count(*) AS lines,
  count(*) FILTER (WHERE n >= 6 AND seq IS NOT NULL AND emp_id IS NOT NULL AND swipe_ts IS NOT NULL) AS valid,
  count(*) FILTER (WHERE n < 6) AS bad_fields,
  count(*) FILTER (WHERE n >= 6 AND seq IS NULL) AS bad_seq,
  count(*) FILTER (WHERE n >= 6 AND seq IS NOT NULL AND emp_id IS NULL) AS bad_emp_id,
  count(*) FILTER (WHERE n >= 6 AND seq IS NOT NULL AND emp_id IS NOT NULL AND swipe_ts IS NULL) AS bad_time
FROM t GROUP BY file_date
