-- Valid serial numbers keyed as a 2-byte salt (id mod 10) and the 4-byte id, big-endian.
SELECT trans_id, serial_no, id, CAST(salt AS SMALLINT) AS salt,
       unhex(printf('%04x%08x', salt, id & 4294967295)) AS row_key
FROM (SELECT trans_id, serial_no, CAST(serial_no AS INTEGER) AS id,
             ((CAST(serial_no AS BIGINT) % 10) + 10) % 10 AS salt
      FROM charge_records
      WHERE regexp_full_match(serial_no, '[+-]?[0-9]+')
        AND TRY_CAST(serial_no AS BIGINT) BETWEEN -2147483648 AND 2147483647) t
