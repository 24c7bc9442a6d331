WITH ${messages},
judged AS (
    SELECT *,
        CASE
            WHEN payload IS NULL THEN 'null_payload'
            WHEN body IS NULL THEN 'not_object'
            WHEN scan_id IS NULL THEN 'no_id'
            WHEN table_name IS NULL AND json_type(body, 'table_name') <> 'NULL'
                OR scanned_at IS NULL AND json_type(body, 'scanned_at') <> 'NULL'
                OR inserted_at IS NULL AND json_type(body, 'inserted_at') <> 'NULL'
                OR parcel_id IS NULL AND json_type(body, 'parcel_id') <> 'NULL'
                OR status IS NULL AND json_type(body, 'status') <> 'NULL'
                OR weight_kg IS NULL AND json_type(body, 'weight_kg') <> 'NULL'
                OR note IS NULL AND json_type(body, 'note') <> 'NULL' THEN 'bad_field'
            ELSE 'ok'
        END AS verdict
    FROM messages
)
SELECT topic, topic_partition, topic_offset, verdict,
    if(verdict = 'ok', COLUMNS('^(scan_id|table_name|scanned_at|inserted_at|parcel_id|status|weight_kg|note)$'), NULL)
FROM judged
