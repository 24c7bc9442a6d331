-- Today's scans in each record's window, numbered as the first read numbered them.
reread AS (
    SELECT r.*, s.scan_id, s.value,
        r.start_offset + row_number() OVER (same_record ORDER BY s.scanned_at, s.scan_id) AS row_offset,
        count(*) OVER same_record = r.end_offset - r.start_offset AS intact
    FROM records r
    JOIN scans s ON s.table_name = r.table_name AND s.scanned_at BETWEEN r.low AND r.high
    WINDOW same_record AS (PARTITION BY r.put_id)
)
