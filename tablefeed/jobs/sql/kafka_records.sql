WITH ${week_by_hour},
${scans},
sent AS (
    SELECT row_number() OVER (ORDER BY window_id, scanned_at, scan_id) - 1 AS row_offset, value
    FROM windows JOIN scans ON scanned_at BETWEEN low AND high
)
SELECT 'scans' AS topic, (row_offset // 100 % 12)::INTEGER AS partition, row_offset, NULL::BLOB AS key, value
FROM sent
