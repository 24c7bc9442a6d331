WITH feeds(start_ms, size_s, jump_s, delay_s, clock) AS (
    VALUES (1555545607250, 150, 60, 300, TIMESTAMP '2019-04-25 00:05:00')
),
${windows}
SELECT window_id, scan_id, window_start_ms, scanned_at
FROM windows JOIN parcel_scans ON scanned_at BETWEEN low AND high
