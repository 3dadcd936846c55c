WITH hdr AS (SELECT lower(line) AS h FROM roster_lines ORDER BY line_no LIMIT 1),
r AS (SELECT string_split(line, ',') AS f FROM roster_lines WHERE lower(line) <> (SELECT h FROM hdr)),
eligible AS (
  SELECT DISTINCT CAST(f[2] AS BIGINT) AS emp_id FROM r
  WHERE len(f) >= 11 AND regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
    AND coalesce(regexp_replace(f[11], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') NOT IN ('Inside Sales', 'Agency Staff'), true)
    AND coalesce(regexp_replace(f[10], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') <> 'Fraud Analysis', true))
SELECT emp_id FROM eligible
