-- Log text with ID numbers, then mobile numbers, replaced by '{'.
SELECT "partition", "offset",
       regexp_replace(
         regexp_replace(decode(value),
           '(?:1[1-5]|2[1-3]|3[1-7]|4[1-6]|5[0-4]|6[1-5]|71|81|82|91)[0-9]{4}(?:19|20)[0-9]{2}(?:0[1-9]|1[0-2])(?:[012][1-9]|30|31)[0-9]{3}[0-9xX]',
           '{', 'g'),
         '1[354789][0-9]{9}', '{', 'g') AS masked
FROM service_messages
WHERE topic = 'svc.applog' AND value IS NOT NULL
