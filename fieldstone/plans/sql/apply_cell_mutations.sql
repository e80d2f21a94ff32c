-- Live cells after the put/delete log: uncovered puts, newest (ts, seq) per cell.
WITH live AS (
    SELECT p.* FROM cell_mutations p
    WHERE p.op = 'put'
      AND NOT EXISTS (SELECT 1 FROM cell_mutations d
                      WHERE d.op = 'delete' AND d.row_key = p.row_key AND d.seq > p.seq
                        AND (d.family IS NULL
                             OR (d.family = p.family AND (d.qualifier IS NULL OR d.qualifier = p.qualifier))))
)
SELECT row_key, family, qualifier, ts, seq, value
FROM (SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC, seq DESC) AS rn
      FROM live) t
WHERE rn = 1
