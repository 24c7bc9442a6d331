WITH ${newest},
feeds AS (
    SELECT table_name, group_name, topic, size_s, jump_s, delay_s, TIMESTAMP '2019-04-25 00:05:00' AS clock,
        coalesce(newest.window_start_ms + 1000::BIGINT * jump_s, start_ms) AS start_ms,
        coalesce(newest.end_offset, -1) AS after
    FROM feed_consumers LEFT JOIN newest USING (table_name, group_name)
    WHERE size_s >= 1 AND jump_s >= 1
),
${windows}
SELECT w.table_name, group_name,
    after + row_number() OVER (
        PARTITION BY w.table_name, group_name ORDER BY window_start_ms, scanned_at, scan_id
    ) AS row_offset,
    window_start_ms, scan_id, topic
FROM windows w JOIN parcel_scans s ON s.table_name = w.table_name AND scanned_at BETWEEN low AND high
