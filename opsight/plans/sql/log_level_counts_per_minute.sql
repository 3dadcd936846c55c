WITH lp AS (SELECT line_id, received_at, string_split(line, chr(9)) AS f FROM log_lines),
lv AS (SELECT line_id, received_at,
  CASE WHEN regexp_full_match(f[1], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_STRPTIME(f[1], '%Y-%m-%d %H:%M:%S') END AS ts,
  upper(regexp_replace(f[2], '^\s+|\s+$', '', 'g')) AS level, f[3] AS message
  FROM lp WHERE len(f) >= 3)
SELECT time_bucket(INTERVAL '60 seconds', ts) AS window_start, level, count(*) AS lines
FROM lv WHERE ts IS NOT NULL AND ts >= CAST(received_at AS TIMESTAMP) - INTERVAL '60 minutes' AND ts <= CAST(received_at AS TIMESTAMP) + INTERVAL '5 minutes'
GROUP BY ALL
