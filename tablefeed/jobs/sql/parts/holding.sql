-- For each runnable consumer and scan of its table, the windows that hold the scan, however far ahead.
holding AS (
    SELECT c.table_name, c.group_name, s.scan_id, s.inserted_at,
        c.start_ms + 1000 * (k.window_id * c.jump_s + c.size_s + c.delay_s) AS release_ms
    FROM feed_consumers c
    JOIN parcel_scans s USING (table_name),
    LATERAL (SELECT epoch_us(s.scanned_at) - epoch_us(date_trunc('second', make_timestamp(c.start_ms * 1000))) AS us),
    LATERAL (
        SELECT unnest(generate_series(
            (us // 1000000 - c.size_s) // greatest(c.jump_s, 1) - 1, us // 1000000 // greatest(c.jump_s, 1)
        )) AS window_id
    ) k
    WHERE c.size_s >= 1 AND c.jump_s >= 1 AND k.window_id >= 0
        AND us BETWEEN 1000000 * k.window_id * c.jump_s AND 1000000 * (k.window_id * c.jump_s + c.size_s)
)
