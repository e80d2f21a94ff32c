-- One row per distinct (topic, value bytes): the earliest delivery and the number of copies.
SELECT topic, arg_min("partition", ("timestamp", "partition", "offset")) AS "partition",
       arg_min("offset", ("timestamp", "partition", "offset")) AS "offset", count(*) AS copies
FROM vehicle_messages
WHERE value IS NOT NULL
GROUP BY topic, value
