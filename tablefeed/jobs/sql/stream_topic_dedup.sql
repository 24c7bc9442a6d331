WITH ${messages}
SELECT topic, scan_id, appended_at, topic_partition, topic_offset, payload, count(*) OVER same_scan AS copies
FROM messages
WHERE scan_id IS NOT NULL
WINDOW same_scan AS (PARTITION BY topic, scan_id)
QUALIFY row_number() OVER (same_scan ORDER BY appended_at, topic_partition, topic_offset) = 1
