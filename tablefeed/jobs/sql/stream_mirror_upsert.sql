WITH ${messages}
SELECT topic, parcel_id, scan_id, scanned_at, status
FROM messages
WHERE scan_id IS NOT NULL AND parcel_id IS NOT NULL AND scanned_at IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY topic, parcel_id
    ORDER BY scanned_at DESC, scan_id DESC, appended_at DESC, topic_partition DESC, topic_offset DESC
) = 1
