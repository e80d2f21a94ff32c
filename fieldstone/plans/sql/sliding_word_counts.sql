-- Words split at whitespace runs (trailing empty words dropped) per 5 s window sliding by 1 s.
-- Times are UTC wall-clock values without a zone.
WITH words AS (
  SELECT floor(epoch(arrived_at)) AS second_s, unnest(CASE WHEN value = '' THEN ['']
                         WHEN regexp_replace(value, '(?:[ \t\n\r\f\x0B]+)+$', '') = '' THEN []::VARCHAR[]
                         ELSE regexp_split_to_array(regexp_replace(value, '(?:[ \t\n\r\f\x0B]+)+$', ''), '[ \t\n\r\f\x0B]+') END) AS word
  FROM text_lines
)
SELECT (to_timestamp(second_s - j) AT TIME ZONE 'UTC') AS window_start, (to_timestamp(second_s - j + 5) AT TIME ZONE 'UTC') AS window_end, word,
       count(*) AS occurrences
FROM words, (SELECT unnest([0, 1, 2, 3, 4]) AS j) s
GROUP BY second_s - j, word
