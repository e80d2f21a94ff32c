-- Merged puts without the rows named by whole-row deletes.
SELECT row_key, family, qualifier, ts, seq, value
FROM (SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC, seq DESC) AS rn
      FROM cell_mutations WHERE op = 'put') t
WHERE rn = 1
  AND row_key NOT IN (SELECT row_key FROM cell_mutations WHERE op = 'delete' AND family IS NULL)
