WITH ${messages}
SELECT c.table_name, group_name, s.scanned_at::DATE AS scan_date, count(DISTINCT s.scan_id) AS owed_scans,
    count(DISTINCT m.scan_id) AS on_time_scans
FROM feed_consumers c
JOIN parcel_scans s USING (table_name)
LEFT JOIN messages m ON m.topic = c.topic AND m.scan_id = s.scan_id
    AND appended_at BETWEEN s.scanned_at AND s.scanned_at + to_seconds(size_s::BIGINT + delay_s + 600)
WHERE jump_s BETWEEN 1 AND size_s
    AND s.scanned_at >= date_trunc('second', make_timestamp(start_ms * 1000)) AND s.scanned_at < TIMESTAMP '2019-04-25'
GROUP BY ALL
