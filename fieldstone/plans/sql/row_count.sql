-- Rows (distinct keys) with at least one live cell after the log.
WITH live AS (
    SELECT p.* FROM cell_mutations p
    WHERE p.op = 'put'
      AND NOT EXISTS (SELECT 1 FROM cell_mutations d
                      WHERE d.op = 'delete' AND d.row_key = p.row_key AND d.seq > p.seq
                        AND (d.family IS NULL
                             OR (d.family = p.family AND (d.qualifier IS NULL OR d.qualifier = p.qualifier))))
)
SELECT count(DISTINCT row_key) AS live_rows FROM live
