WITH ${records},
${commits},
${scans},
${messages},
missed AS (
    SELECT DISTINCT c.table_name, c.group_name, c.topic, s.scan_id, s.scanned_at, s.value
    FROM feed_consumers c
    JOIN records r USING (table_name, group_name)
    LEFT JOIN commits USING (table_name, group_name)
    JOIN scans s ON s.table_name = c.table_name AND s.scanned_at BETWEEN r.low AND r.high
    WHERE r.end_offset <= coalesce(done, -1)
        AND NOT EXISTS (SELECT 1 FROM messages m WHERE m.topic = c.topic AND m.scan_id = s.scan_id)
)
SELECT table_name, group_name,
    after + row_number() OVER (PARTITION BY table_name, group_name ORDER BY scanned_at, scan_id) AS row_offset,
    scan_id, topic, value
FROM missed
JOIN (SELECT table_name, group_name, max(end_offset) AS after FROM records GROUP BY ALL) USING (table_name, group_name)
