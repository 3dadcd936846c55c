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
tok AS (SELECT unnest(string_split(text, ' ')) AS t FROM po WHERE is_object AND lower(lang) = 'en' AND text IS NOT NULL)
SELECT substr(t, 2) AS tag, count(*) AS count FROM tok WHERE starts_with(t, '#') GROUP BY ALL
