-- Usable lines as a map of each top-level field's text (JSON null as 'null') plus the raw line.
SELECT map_from_entries(list_transform(json_keys(value), lambda k: struct_pack(
           k := k, v := coalesce(json_extract_string(value, '$."' || k || '"'), 'null')))) AS props,
       value AS json
FROM link_checks
WHERE value <> '' AND json_valid(value) AND json_type(value) = 'OBJECT'
