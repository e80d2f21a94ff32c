-- Comma tokens: empty pieces dropped, then U+0000..U+0020 stripped; token 1101 routed to 0.
SELECT token, count(*) AS occurrences, CASE WHEN token = '1101' THEN 0 ELSE 1 END AS route
FROM (SELECT regexp_replace(piece, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS token
      FROM (SELECT unnest(string_split(value, ',')) AS piece FROM text_lines) s
      WHERE piece <> '') t
GROUP BY token
