WITH tok AS (
  SELECT unnest(CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ' '), ' ') END) AS word
  FROM text_lines),
c AS (SELECT word, count(*) AS count FROM tok WHERE word <> '' GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count FROM c ORDER BY count DESC, word LIMIT 20
