WITH lp AS (SELECT line_id, received_at, file_name, string_split(line, chr(9)) AS f FROM log_lines),
lv AS (SELECT line_id, received_at, regexp_replace(file_name, '-[^-]*$', '') AS node,
  CASE WHEN regexp_full_match(f[1], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_STRPTIME(f[1], '%Y-%m-%d %H:%M:%S') END AS ts,
  upper(regexp_replace(f[2], '^\s+|\s+$', '', 'g')) AS level, f[3] AS message
  FROM lp WHERE len(f) >= 3),
e AS (
  SELECT node, ts, regexp_replace(regexp_replace(split_part(message, ' | ', 1), '^\s+|\s+$', '', 'g'), '[0-9]+', '#', 'g') AS pattern FROM lv
  WHERE level = 'ERROR' AND ts >= CAST(received_at AS TIMESTAMP) - INTERVAL '60 minutes' AND ts <= CAST(received_at AS TIMESTAMP) + INTERVAL '5 minutes'),
o AS (SELECT *, coalesce(ts > lag(ts) OVER (PARTITION BY node ORDER BY ts) + INTERVAL '30 minutes', true) AS opens FROM e),
i AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY node ORDER BY ts) AS number FROM o)
SELECT node, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS lines, list_sort(list(DISTINCT pattern)) AS patterns FROM i GROUP BY node, number
