-- Untrimmed comma tokens; trailing empty tokens dropped, an empty line gives one empty token.
SELECT token, count(*) AS occurrences
FROM (SELECT unnest(CASE WHEN value = '' THEN ['']
                         WHEN regexp_replace(value, ',+$', '') = '' THEN []::VARCHAR[]
                         ELSE string_split(regexp_replace(value, ',+$', ''), ',') END) AS token
      FROM text_lines) t
GROUP BY token
