-- Live rows per key range ([start, end) in byte order, split at '4', '8', 'c'); empty ranges count 0.
WITH live AS (
    SELECT p.* FROM cell_mutations p
    WHERE p.op = 'put'
      AND NOT EXISTS (SELECT 1 FROM cell_mutations d
                      WHERE d.op = 'delete' AND d.row_key = p.row_key AND d.seq > p.seq
                        AND (d.family IS NULL
                             OR (d.family = p.family AND (d.qualifier IS NULL OR d.qualifier = p.qualifier))))
), ranges AS (
  SELECT * FROM (VALUES (0, NULL::BLOB, '4'::BLOB), (1, '4'::BLOB, '8'::BLOB), (2, '8'::BLOB, 'c'::BLOB),
                        (3, 'c'::BLOB, NULL::BLOB)) r(range_id, start_key, end_key)
)
SELECT r.range_id, r.start_key, r.end_key, count(DISTINCT k.row_key) AS live_rows
FROM ranges r LEFT JOIN live k ON (r.start_key IS NULL OR k.row_key >= r.start_key) AND (r.end_key IS NULL OR k.row_key < r.end_key)
GROUP BY ALL
