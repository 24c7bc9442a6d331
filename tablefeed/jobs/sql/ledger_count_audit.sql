WITH ${records}
SELECT r.table_name, group_name, window_start_ms, end_offset - start_offset AS recorded_rows,
    count(scan_id) AS present_rows, count(*) FILTER (inserted_at > written_at) AS late_rows,
    recorded_rows - present_rows + late_rows AS vanished_rows
FROM records r LEFT JOIN parcel_scans s ON s.table_name = r.table_name AND scanned_at BETWEEN low AND high
GROUP BY r.table_name, group_name, window_start_ms, recorded_rows
HAVING late_rows <> 0 OR vanished_rows <> 0
