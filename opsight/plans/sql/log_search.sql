WITH lt AS (SELECT line_id, line,
  CASE WHEN regexp_full_match(split_part(line, chr(9), 1), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
       THEN TRY_STRPTIME(split_part(line, chr(9), 1), '%Y-%m-%d %H:%M:%S') END AS ts
  FROM log_lines)
SELECT line_id, line FROM lt
WHERE contains(lower(line), 'error') AND ts > TIMESTAMP '2024-03-05 00:00:00' AND ts < TIMESTAMP '2024-03-20 00:00:00'
  AND contains(lower(line), 'timeout')
