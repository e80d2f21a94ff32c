-- Non-empty lines whose stripped first comma field is a 32-bit integer, with that code.
SELECT TRY_CAST(first AS INTEGER) AS code, value AS line
FROM (SELECT value,
             split_part(regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), ',', 1) AS first
      FROM text_lines WHERE value <> '') t
WHERE regexp_full_match(first, '[+-]?[0-9]+') AND TRY_CAST(first AS INTEGER) IS NOT NULL
