WITH ${week_by_minute},
sent AS (
    SELECT window_id // 1440 AS batch_no, scan_id,
        row_number() OVER (ORDER BY window_id, scanned_at, scan_id) - 1 AS row_offset,
        (row_number() OVER (PARTITION BY window_id // 1440 ORDER BY window_id, scanned_at, scan_id) - 1) // 100
            AS chunk_no
    FROM windows JOIN parcel_scans ON scanned_at BETWEEN low AND high
)
SELECT batch_no, chunk_no, min(row_offset) AS first_offset, max(row_offset) AS last_offset,
    arg_min(scan_id, row_offset) AS first_scan_id, arg_max(scan_id, row_offset) AS last_scan_id, count(*) AS row_count
FROM sent
GROUP BY ALL
