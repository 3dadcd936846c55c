WITH lp AS (SELECT line_id, received_at, file_name, string_split(line, chr(9)) AS f FROM log_lines),
lv AS (SELECT line_id, received_at, file_name,
  CASE WHEN regexp_full_match(f[1], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_STRPTIME(f[1], '%Y-%m-%d %H:%M:%S') END AS ts,
  upper(regexp_replace(f[2], '^\s+|\s+$', '', 'g')) AS level, f[3] AS message
  FROM lp WHERE len(f) >= 3)
SELECT regexp_extract(file_name, '(node[0-9]+)', 1) AS node, date_trunc('hour', ts) AS hour, count(*) AS lines,
  count(*) FILTER (WHERE level = 'ERROR') AS errors, count(*) FILTER (WHERE level = 'ERROR') / count(*) AS error_share
FROM lv WHERE ts IS NOT NULL GROUP BY ALL
