WITH feeds(start_ms, size_s, jump_s, delay_s, clock) AS (
    VALUES (1555555555555, 60, 60, 60, TIMESTAMP '2019-04-25 00:05:00')
),
${windows},
${scans}
SELECT row_number() OVER (ORDER BY window_id, scanned_at, scan_id) - 1 AS row_offset,
    window_id, scan_id, 'scans' AS topic, NULL::BLOB AS key, value
FROM windows JOIN scans ON scanned_at BETWEEN low AND high
