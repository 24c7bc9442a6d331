WITH ${week_by_minute}
SELECT window_id, scan_id, epoch_us(inserted_at) - epoch_us(high + to_seconds(delay_s)) AS late_us,
    bool_and(late_us > 0) OVER (PARTITION BY scan_id) AS lost
FROM windows JOIN parcel_scans ON scanned_at BETWEEN low AND high
QUALIFY late_us > 0
