WITH lp AS (SELECT line_id, received_at, string_split(line, chr(9)) AS f FROM log_lines),
lv AS (SELECT line_id, received_at,
  CASE WHEN regexp_full_match(f[1], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_STRPTIME(f[1], '%Y-%m-%d %H:%M:%S') END AS ts,
  upper(regexp_replace(f[2], '^\s+|\s+$', '', 'g')) AS level, f[3] AS message
  FROM lp WHERE len(f) >= 3),
pat AS (SELECT regexp_replace(regexp_replace(split_part(message, ' | ', 1), '^\s+|\s+$', '', 'g'), '[0-9]+', '#', 'g') AS pattern
        FROM lv WHERE level = 'ERROR'),
c AS (SELECT pattern, count(*) AS lines FROM pat GROUP BY pattern)
SELECT CAST(row_number() OVER (ORDER BY lines DESC, pattern) AS INTEGER) AS rank, pattern, lines FROM c ORDER BY lines DESC, pattern LIMIT 10
