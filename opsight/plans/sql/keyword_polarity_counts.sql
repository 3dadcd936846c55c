WITH pv AS (
  SELECT line_id, CAST(received_at AS TIMESTAMP) AS received_at, json,
    CASE WHEN json_valid(json) THEN json END AS j
  FROM post_lines),
pp AS (
  SELECT line_id, received_at, json, CASE WHEN coalesce(json_type(j) = 'OBJECT', false) THEN j END AS json_obj,
    coalesce(json_type(j) = 'OBJECT', false) AS is_object
  FROM pv),
po AS (
  SELECT *,
    json_extract_string(json_obj, '$.lang') AS lang,
    json_extract_string(json_obj, '$.text') AS text,
    CASE WHEN regexp_full_match(json_extract_string(json_obj, '$.created_at'), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
         THEN TRY_STRPTIME(json_extract_string(json_obj, '$.created_at'), '%Y-%m-%dT%H:%M:%SZ') END AS created_at,
    is_object AND coalesce(json_type(json_obj, '$.id') IN ('BIGINT', 'UBIGINT'), false)
      AND TRY_CAST(json_extract(json_obj, '$.id') AS BIGINT) IS NOT NULL AS is_post
  FROM pp),
sp AS (
  SELECT line_id, text,
    list_filter(
      list_transform(string_split(regexp_replace(text, '([.!?])(\s)', '\1' || chr(1) || '\2', 'g'), chr(1)),
                     lambda s: regexp_replace(s, '^\s+|\s+$', '', 'g')),
      lambda s: s <> '') AS sents
  FROM po WHERE is_object AND lower(lang) = 'en'),
sent AS (SELECT line_id, CAST(i - 1 AS INTEGER) AS pos, sents[i] AS sentence
         FROM (SELECT line_id, sents, generate_subscripts(sents, 1) AS i FROM sp WHERE text IS NOT NULL AND len(sents) > 0)),
best AS (SELECT line_id, arg_max(sentence, (length(sentence), -pos)) AS sentence FROM sent GROUP BY line_id),
ws AS (SELECT line_id, pos, lower(unnest(regexp_extract_all(sentence, '(\p{L}+)', 1))) AS word FROM sent),
sums AS (SELECT ws.line_id, ws.pos, sum(w.weight) AS s FROM ws JOIN word_weights w ON ws.word = w.word GROUP BY ALL),
scored AS (
  SELECT sp.line_id, sp.text,
    CASE WHEN best.sentence IS NULL THEN 0 ELSE CAST(CASE WHEN coalesce(sums.s, 0) <= -3 THEN 0 WHEN coalesce(sums.s, 0) <= -1 THEN 1 WHEN coalesce(sums.s, 0) < 1 THEN 2 WHEN coalesce(sums.s, 0) < 3 THEN 3 ELSE 4 END AS INTEGER) END AS score
  FROM sp LEFT JOIN best ON sp.line_id = best.line_id
  LEFT JOIN sent ON sent.line_id = best.line_id AND sent.sentence = best.sentence AND best.sentence IS NOT NULL
  LEFT JOIN sums ON sums.line_id = sent.line_id AND sums.pos = sent.pos)
SELECT count(*) FILTER (WHERE score >= 2) AS positive, count(*) FILTER (WHERE score < 2) AS negative FROM scored WHERE contains(lower(text), 'delay')
