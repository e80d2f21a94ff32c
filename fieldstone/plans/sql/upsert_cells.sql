-- All puts merged: per cell the put with the greatest (ts, seq).
SELECT row_key, family, qualifier, ts, seq, value
FROM (SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC, seq DESC) AS rn
      FROM cell_mutations WHERE op = 'put') t
WHERE rn = 1
