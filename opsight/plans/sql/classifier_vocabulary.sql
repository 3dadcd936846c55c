WITH s AS (SELECT regexp_split_to_array(regexp_replace(line, '^\s+|\s+$', '', 'g'), '\s+') AS p FROM training_samples),
t AS (SELECT unnest(p[2:]) AS token FROM s WHERE p[1] <> '')
SELECT token, count(*) AS occurrences FROM t GROUP BY token HAVING count(*) >= 2
