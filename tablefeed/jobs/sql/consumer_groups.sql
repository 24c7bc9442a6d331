WITH feeds(group_name, start_ms, size_s, jump_s, delay_s, clock) AS (
    VALUES
        ('live', epoch_ms(TIMESTAMP '2019-04-18'), 60, 60, 300, TIMESTAMP '2019-04-25 00:05:00'),
        ('overlap', epoch_ms(TIMESTAMP '2019-04-18'), 7200, 3600, 300, TIMESTAMP '2019-04-25 00:05:00'),
        ('spot', epoch_ms(TIMESTAMP '2019-04-19 00:50:00'), 900, 3600, 300, TIMESTAMP '2019-04-24')
),
${windows}
SELECT group_name,
    row_number() OVER (PARTITION BY group_name ORDER BY window_id, scanned_at, scan_id) - 1 AS row_offset,
    window_id, scan_id
FROM windows JOIN parcel_scans ON scanned_at BETWEEN low AND high
