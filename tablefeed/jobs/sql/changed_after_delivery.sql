WITH ${messages},
sent AS (
    SELECT *
    FROM messages
    WHERE scan_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY topic, scan_id ORDER BY appended_at DESC, topic_partition DESC, topic_offset DESC
    ) = 1
)
SELECT topic, sent.scan_id, if(s.scan_id IS NULL, 'deleted', 'updated') AS change, sent.status AS sent_status,
    s.status AS current_status, sent.weight_kg AS sent_weight_kg, s.weight_kg AS current_weight_kg
FROM sent LEFT JOIN parcel_scans s ON s.scan_id = sent.scan_id
WHERE s.scan_id IS NULL OR sent.status IS DISTINCT FROM s.status OR sent.weight_kg IS DISTINCT FROM s.weight_kg
