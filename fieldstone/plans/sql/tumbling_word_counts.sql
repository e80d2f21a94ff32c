-- Words split at single spaces (trailing empty words dropped) per 5 s tumbling window of arrival time.
-- Times are UTC wall-clock values without a zone.
SELECT (to_timestamp(start_s) AT TIME ZONE 'UTC') AS window_start, word, count(*) AS occurrences
FROM (SELECT floor(epoch(arrived_at) / 5) * 5 AS start_s,
             unnest(CASE WHEN value = '' THEN ['']
                         WHEN regexp_replace(value, '(?: )+$', '') = '' THEN []::VARCHAR[]
                         ELSE regexp_split_to_array(regexp_replace(value, '(?: )+$', ''), ' ') END) AS word
      FROM text_lines) t
GROUP BY start_s, word
